import json
from pathlib import Path

import pytest

from tests.helpers import (
    multiset,
    playlist_page_response,
    artist_response,
    rows,
    search,
    top_tracks_response,
)
from tracklake.cli import QUERIES, main
from tracklake.sources.csv_exports import read_exports


def test_pipeline_commands_end_to_end(spark, tmp_path, capsys):
    api_responses = [
        playlist_page_response("p", 0, 1, {"One": ["a"]}),
        artist_response("a", "Ana"),
        search("Ana", "a"),
        top_tracks_response("a", {"t": 80}),
    ]
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "calls.jsonl").write_text(
        "\n".join(json.dumps(response, default=str) for response in api_responses)
    )
    source = f"--responses {tmp_path}/responses"
    target = f"--catalog cli --location {tmp_path}/lake"
    for command in [
        f"ingest --landed {tmp_path}/landed {source} --quarantine {tmp_path}/unreadable",
        f"compact {source} {target}",
        f"increment {source} {target}",
        f"bronze {source} {target} --playlist p --playlist q --page-size 50",
        f"silver {target}",
        f"gold {target} --as-of 2030-01-01",
        f"refresh {source} {target} --as-of 2025-06-30 --run-id nightly-1",
        f"audio {source} {target}",
        f"merge-audio {source} --folder {tmp_path}/audio",
        f"read curated_faixa_detalhes --location {tmp_path}/lake --output {tmp_path}/details",
        f"history {source} {target}",
        f"conform {target}",
        f"export {source} --exports {tmp_path}/exports --date 2025-06-30 --single-file",
        f"archive --exports {tmp_path}/exports --folder {tmp_path}/archive",
        f"stream artist-queue {source} --folder {tmp_path}/queue",
        f"merge artists {source} --folder {tmp_path}/artists --start-from cli_bronze.df_artist_details",
    ]:
        main(command.split())
    assert rows(spark.table("cli_gold.agg_artistas_lancamentos_recentes")) == multiset(
        ("a", "Ana", 80.0, 1)
    )
    assert rows(
        spark.table("cli_silver.artist_history"), "artist_id", "version"
    ) == multiset(("a", 1))
    assert rows(spark.table("cli_silver.typed_tracks"), "popularity") == multiset((80,))
    assert rows(spark.read.parquet(f"{tmp_path}/details"), "id_faixa") == multiset(
        ("t",)
    )
    assert rows(read_exports(spark, f"{tmp_path}/exports"), "name") == multiset(
        ("Ana",)
    )
    assert rows(spark.read.parquet(f"{tmp_path}/archive/table"), "name") == multiset(
        ("Ana",)
    )
    assert rows(spark.read.parquet(f"{tmp_path}/queue/table"), "artist_id") == multiset(
        ("a",)
    )
    assert "unchanged" in capsys.readouterr().out


def test_query_writes_to_output_path(spark, small_dir, tmp_path):
    main(
        ["query", "artist_profiles", "--data", small_dir, "--output", f"{tmp_path}/out"]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(
        QUERIES["artist_profiles"](spark, small_dir)
    )


def test_every_query_is_listed_and_documented(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert all(
        query.__doc__ and f"`{name}`" in readme for name, query in QUERIES.items()
    )
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
