"""Default license notices and texts used for license detection."""

from __future__ import annotations

import re
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


RIGHTS_RESERVED = "LicenseRef-Proprietary"
# Maps a license to those whose texts contain its wording. Its match is suppressed when one of those also matches.
CONTAINED_IN = {
    "BSD-2-Clause": ("BSD-3-Clause",),
    RIGHTS_RESERVED: ("BSD-2-Clause", "BSD-3-Clause"),
}

# Notices are normalized to "under <name> license", whatever precedes the name, with these stopwords removed from it.
_NAME_STOPWORDS = (
    "the|an?|terms|of|either|gnu|licen[sc]es?|version|v|only|or|later|international"
)
NAME_STOPWORD_PATTERN = rf"(?i)\b(?:{_NAME_STOPWORDS})\b|v(?=\d)|\.0\b"

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
} | dict.fromkeys(("BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), "restricted")

# SPDX identifier, category, and the aliases used in notices.
_LICENSES = (
    ("MIT", "permissive", ()),
    ("ISC", "permissive", ()),
    ("BSD-2-Clause", "permissive", ("2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", "permissive", ("3-Clause BSD", "New BSD")),
    ("Apache-2.0", "permissive", ()),
    ("CC0-1.0", "public_domain", ("CC0", "CC0 1.0 Universal")),
    ("Unlicense", "public_domain", ()),
    ("MPL-2.0", "copyleft", ("Mozilla Public License 2.0",)),
    ("LGPL-2.0", "copyleft", ("Library General Public License 2",)),
    ("LGPL-2.1", "copyleft", ("Lesser General Public License 2.1",)),
    ("LGPL-3.0", "copyleft", ("Lesser General Public License 3",)),
    ("GPL-2.0", "copyleft", ("General Public License 2",)),
    ("GPL-3.0", "copyleft", ("General Public License 3",)),
    ("AGPL-3.0", "copyleft", ("Affero General Public License 3",)),
    ("GFDL-1.3", "copyleft", ("Free Documentation License 1.3",)),
    *(
        (
            f"CC-{terms}-{version}",
            category,
            (
                f"Creative Commons {' '.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} {version}",
            ),
        )
        for terms, category in _CREATIVE_COMMONS_CATEGORIES.items()
        for version in ("3.0", "4.0")
    ),
    (RIGHTS_RESERVED, "restricted", ()),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

# Paragraphs that identify a standard file header, or a license text embedded in a longer document.
_PARAGRAPHS = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("LGPL-2.0", _GNU_NOTICE.format("Library ", "2")),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser ", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser ", "3")),
    ("GPL-2.0", _GNU_NOTICE.format("", "2")),
    ("GPL-3.0", _GNU_NOTICE.format("", "3")),
    ("AGPL-3.0", _GNU_NOTICE.format("Affero ", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (RIGHTS_RESERVED, "All rights reserved."),
)


def default_templates() -> list[LicenseTemplate]:
    """Return templates for each license's notices, identifying paragraphs and, if in `license_texts`, full text."""
    templates = []
    for spdx_id, category, aliases in _LICENSES:
        texts = [
            f"under {re.sub(NAME_STOPWORD_PATTERN, ' ', name)} license"
            for name in (spdx_id, *aliases)
        ]
        texts += [text for license_id, text in _PARAGRAPHS if license_id == spdx_id]
        if (
            full_text_path := files(__package__) / "license_texts" / f"{spdx_id}.txt"
        ).is_file():
            texts.append(full_text_path.read_text(encoding="utf-8"))
        templates += [LicenseTemplate(spdx_id, category, text) for text in texts]
    return templates
