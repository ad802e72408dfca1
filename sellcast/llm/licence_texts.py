"""Known licences: name and whole texts, as their publishers word them.

Long texts stand in files of their own, named for the licence, in the folder `licences`.
"""

from __future__ import annotations

import re
from importlib import resources

_END = "END OF TERMS AND CONDITIONS"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

LICENCES = {
    "MIT": [_MIT, f"MIT License\n\n{_MIT}", "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": [_ISC, f"ISC License\n\n{_ISC}", "Released under the ISC License.", "Licensed under the ISC License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

#: Spellings that licence texts use interchangeably.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub-license": "sublicense",
             "non-infringement": "noninfringement", "merchantibility": "merchantability", "organisation": "organization",
             "authorised": "authorized", "favour": "favor", "honour": "honor", "whilst": "while", "holder": "owner", "holders": "owners"}


def forms(text: str) -> list[str]:
    """A licence text as it is usually passed on: with or without what follows its terms
    and the numbers of its clauses, and with broken lines or a line for each paragraph."""
    whole = [text]
    if _END in text:
        terms = text.split(_END)[0]
        whole += [terms, terms + _END]
    if len(text) < 2000:  # short ones are often given with bullets
        whole.append(re.sub(r"(?m)^ *[0-9]\.", "*", text))
    return whole + [re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", t) for t in whole]


def whole_licences() -> dict[str, list[str]]:
    """All known licences: name to the texts it is found by."""
    found = {name: list(texts) for name, texts in LICENCES.items()}
    for file in resources.files(__package__).joinpath("licences").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).extend(forms(file.read_text("utf-8")))
    return found
