"""Default templates for the licence scan: names, SPDX tags, notices and full texts of common licences."""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable


@dataclass(frozen=True)
class Template:
    """A text to scan for. A ``phrase`` matches word for word, anywhere; others allow partial and fuzzy matches.

    A ``mention`` only names a licence, which is weak evidence of what the text is licensed under.
    """

    label: str
    text: str
    phrase: bool = False
    mention: bool = False


def read_templates(folder: Traversable) -> list[Template]:
    """Load a template from each ``LABEL.txt`` or ``LABEL_VERSION.txt`` file in a local folder."""
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".txt")),
        key=lambda file: file.name,
    )
    return [
        Template(
            file.name.removesuffix(".txt").partition("_")[0], file.read_text("utf-8")
        )
        for file in files
    ]


BASE_PHRASES = (
    Template("mit", "MIT License", phrase=True, mention=True),
    Template("apache", "Apache License", phrase=True, mention=True),
    Template("gpl", "General Public License", phrase=True, mention=True),
)

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version."""

_NOTICES = {
    "mit": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ),
    "apache": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    ),
    "gpl": (_GNU_NOTICE.format(name="General Public License"),),
    "lgpl": (_GNU_NOTICE.format(name="Lesser General Public License"),),
    "agpl": (_GNU_NOTICE.format(name="Affero General Public License"),),
    "bsd-2-clause": (_BSD_TERMS,),
    "bsd-3-clause": (_BSD_TERMS + _BSD_THIRD_CLAUSE,),
    "isc": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "mpl": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "unlicense": (
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
}

# SPDX identifier prefixes, which are also used (lowercased) as labels.
_SPDX_FAMILIES = "AGPL Apache Artistic BSD-2-Clause BSD-3-Clause CC0 EPL GFDL GPL ISC LGPL MIT MPL Unlicense".split()

_NAMES = {
    "lgpl": ("Lesser General Public License", "Library General Public License"),
    "agpl": ("Affero General Public License",),
    "gfdl": ("GNU Free Documentation License",),
    "bsd-2-clause": ("BSD 2-Clause",),
    "bsd-3-clause": ("BSD 3-Clause",),
    "mpl": ("Mozilla Public License",),
    "cc0": ("CC0 1.0",),
    "cc-by": ("CC BY 4.0", "Commons Attribution 4.0"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "all-rights-reserved": ("All rights reserved",),
}

TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(label, name, mention=True)
        for label, names in _NAMES.items()
        for name in names
    ),
    *(
        Template(family.lower(), f"SPDX-License-Identifier: {family}")
        for family in _SPDX_FAMILIES
    ),
    *(Template(label, text) for label, texts in _NOTICES.items() for text in texts),
    *read_templates(resources.files(__package__) / "licence_files"),
)
