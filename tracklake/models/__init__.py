"""Models trained on the catalog. Training and scoring are distributed; only fixed-size parameters are collected."""
