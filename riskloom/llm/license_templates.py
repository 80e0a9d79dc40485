"""Built-in licence templates: SPDX identifiers with their titles, standard notices and full texts."""

from __future__ import annotations

from importlib import resources

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common spellings of each licence's title.
_TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("Eclipse Public License, version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}
# Format strings for one-line notices that refer to a licence by title.
_PHRASES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
# The paragraph that identifies each licence's standard header or full text.
_NOTICES = (
    ("AGPL-3.0", _GNU_NOTICE.format("Affero General", "3")),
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
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("GPL-2.0", _GNU_NOTICE.format("General", "2")),
    ("GPL-3.0", _GNU_NOTICE.format("General", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser General", "3")),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
# These licences have no bundled full text. Their exact headings stop a similar licence's text from scoring higher.
_HEADINGS = (
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ),
    (
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
    ),
)
FULL_TEXTS = {
    entry.name.removesuffix(".txt"): entry.read_text(encoding="utf-8")
    for entry in resources.files("riskloom.llm").joinpath("license_texts").iterdir()
}

TEMPLATES = (
    *((name, f"SPDX-License-Identifier: {name}") for name in _TITLES),
    *(
        (name, phrase.format(title))
        for name, titles in _TITLES.items()
        for title in titles
        for phrase in _PHRASES
    ),
    *_NOTICES,
    *_HEADINGS,
    *sorted(FULL_TEXTS.items()),
)
