"""Templates and phrases for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice or clause. Templates in a ``family`` are near-identical, so only the best match sets the label."""

    label: str
    text: str
    family: str | None = None


# License names, matched as consecutive words anywhere in a text.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_LICENSES = {
    "gpl": "GNU General",
    "lgpl": "GNU Lesser General",
    "agpl": "GNU Affero General",
}
_GNU_NOTICES = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} Public License as "
    "published by the Free Software Foundation",
    "licensed under the {} Public License",
)
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices and grant clauses of public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, notice.format(name), "gnu")
        for label, name in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"cc-{code}", f"{name} {version}", "creative-commons")
        for code, terms in _CREATIVE_COMMONS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
)
