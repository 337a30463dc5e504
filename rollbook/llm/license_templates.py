"""Templates for license scanning: the names of common licenses and excerpts from their standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text indicating that a document is under the license `label`. Matching ignores case and punctuation."""

    label: str
    text: str
    tolerance: float = 0.0
    """Maximum fraction of words that may be substituted, deleted or inserted."""


LICENSE_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

ADDITIONAL_LICENSE_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("isc", "ISC License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""

# The grant clause of each license's standard notice. Copies are often rewrapped, shortened or reworded.
_NOTICE_TEXTS = {
    "agpl": _GNU_NOTICE.format("Affero"),
    "apache": """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl": _GNU_NOTICE.format(""),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl": _GNU_NOTICE.format("Lesser"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
NOTICES = tuple(
    Template(label, text, tolerance=0.2) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*LICENSE_NAMES, *ADDITIONAL_LICENSE_NAMES, *NOTICES)
