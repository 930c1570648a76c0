"""Names, notices and full texts of common public licenses, as (label, text) pairs."""

from __future__ import annotations

import re
from importlib.resources import files

# Minimum words per clause. A heading or short sentence can't identify a license, so short paragraphs are merged.
_CLAUSE_WORDS = 20

LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_UNLICENSE_TERMS = """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org/>"""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}

_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    ("mit", _MIT),
    ("mit", "under the MIT License"),
    ("apache", _APACHE),
    ("apache", "under the Apache License, Version 2.0"),
    ("bsd-2-clause", _BSD),
    ("bsd-3-clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("isc", _ISC),
    ("mpl", _MPL),
    ("mpl", "Mozilla Public License"),
    ("unlicense", _UNLICENSE),
    *((label, _GNU_NOTICE.format(name=name)) for label, name in _GNU_NAMES.items()),
    *((label, f"the {name}") for label, name in _GNU_NAMES.items()),
    *(
        (label, f"Creative Commons {terms}")
        for label, terms in _CREATIVE_COMMONS.items()
    ),
    *((label, label) for label in _CREATIVE_COMMONS),
    ("cc0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "All rights reserved"),
)


def load_full_texts() -> list[tuple[str, str]]:
    """Load the full license texts, with paragraphs separated by blank lines.

    Long licenses are read from package files named <label>_<version>.txt.
    """
    inline_licenses = {
        "mit": (_MIT, _MIT_DISCLAIMER),
        "bsd-2-clause": (_BSD, _BSD_DISCLAIMER),
        "bsd-3-clause": (_BSD, _BSD_THIRD_CLAUSE, _BSD_DISCLAIMER),
        "isc": (_ISC, _ISC_DISCLAIMER),
        "unlicense": (_UNLICENSE, _UNLICENSE_TERMS),
    }
    license_files = sorted(
        files(__package__).joinpath("license_terms").iterdir(),
        key=lambda file: file.name,
    )
    return [
        *(
            (label, "\n\n".join(paragraphs))
            for label, paragraphs in inline_licenses.items()
        ),
        *(
            (file.name.partition("_")[0], file.read_text(encoding="utf-8"))
            for file in license_files
        ),
    ]


def load_all_templates() -> list[tuple[str, str]]:
    """Return the notices in ``TEMPLATES``, the texts from ``load_full_texts`` and their clauses, deduplicated.

    The GNU licenses share clauses that differ only in the license name, so a variant is generated for each name.
    """
    full_texts = load_full_texts()
    gpl_name = _GNU_NAMES["gpl"]
    clauses = [
        (label, clause) for label, text in full_texts for clause in _split_clauses(text)
    ]
    shared_clauses = [
        clause for label, clause in clauses if label == "gpl" and gpl_name in clause
    ]
    gnu_variants = [
        (label, clause.replace(gpl_name, name))
        for label, name in _GNU_NAMES.items()
        for clause in shared_clauses
    ]
    return list(dict.fromkeys([*TEMPLATES, *full_texts, *clauses, *gnu_variants]))


def _split_clauses(text: str) -> list[str]:
    clauses, words = [], []
    for paragraph in re.split(r"\n[\s*]*\n", text):
        words += paragraph.split()
        if len(words) >= _CLAUSE_WORDS:
            clauses.append(words)
            words = []
    clauses[-1] += words
    return list(map(" ".join, clauses))
