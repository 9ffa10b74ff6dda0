"""Usual wordings of common licences: references by name, file headers, and passages of the licences' own texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Names that short references call a licence by.
TITLES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache-2.0"),
    "MIT": ("MIT License", "MIT Licence", "MIT/X11 License", "Expat License"),
    "ISC": ("ISC License", "ISC Licence"),
    "BSD": ("BSD License", "BSD Licence", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License",
            "Modified BSD License", "Simplified BSD License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0",
                "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License v. 1.0", "Eclipse Public License v1.0",
                "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v2.0",
                "Eclipse Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero", "Creative Commons CC0", "CC0 License"),
} | {
    f"{short}-{version}": tuple(title.format(number) for number in (version.removesuffix(".0"), version) for title in (
        f"GNU {kind}General Public License, version {{}}", f"GNU {kind}General Public License v{{}}",
        f"GNU {kind}General Public License {{}}", f"GNU {short} version {{}}", f"GNU {short} v{{}}",
        f"{short} version {{}}", f"{short} v{{}}", f"{short}v{{}}", f"{short} {{}}"))
    for short, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")),
                                  ("AGPL", "Affero ", ("3.0",))) for version in versions
}

#: A title of MIN_WORDS or more is a reference by itself; a shorter one needs words before it.
LEADS = ("under", "under the", "under a", "terms of the")
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
MIN_WORDS = 5

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

_GNU_HEADER = ("{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public "
               "License as published by the Free Software Foundation{} either version {} of the License, or (at your "
               "option) any later version")

#: Headers and passages; a whole licence text contains its passages.
PASSAGES = [
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU_HEADER.format("This program", ";", "", ";", "2")),
    *((name, _GNU_HEADER.format(f"This {work}", ";", kind, ";", version)) for work in ("program", "library")
      for name, kind, version in (("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at"),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
                   "Sections 1 through 9 of this document. \"Licensor\" shall mean the copyright owner or entity authorized "
                   "by the copyright owner that is granting the License"),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
                   "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
                   "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such "
                   "Derivative Works in Source or Object form"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, Licensor provides the Work (and each "
                   "Contributor provides its Contributions) on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                   "KIND, either express or implied"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works. The "
                "licenses for most software and other practical works are designed to take away your freedom to share and "
                "change the works"),
    ("GPL-3.0", "All rights granted under this License are granted for the term of copyright on the Program, and are "
                "irrevocable provided the stated conditions are met. This License explicitly affirms your unlimited "
                "permission to run the unmodified Program"),
    ("GPL-3.0", "You may convey covered works to others for the sole purpose of having them make modifications exclusively "
                "for you, or provide you with facilities for running those works"),
    ("GPL-2.0", "This License applies to any program or other work which contains a notice placed by the copyright holder "
                "saying it may be distributed under the terms of this General Public License"),
    ("LGPL-2.1", "This license, the Lesser General Public License, applies to some specially designated software "
                 "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
                 "of the GNU General Public License, supplemented by the additional permissions listed below"),
    ("MPL-2.0", "under intellectual property rights (other than patent or trademark) Licensable by such Contributor to use, "
                "reproduce, make available, modify, display, perform, distribute, and otherwise exploit its Contributions"),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
                "Rights (defined below) upon the creator and subsequent owner(s)"),
    ("CC0-1.0", "https://creativecommons.org/publicdomain/zero/1.0"),
]


def _references() -> Iterator[tuple[str, str]]:
    def words(text: str) -> int:
        return len(re.findall(r"\w+", text))

    titles = [(name, title) for name, known in TITLES.items() for title in known]
    for version in ("3.0", "4.0"):
        for code, title in CREATIVE_COMMONS.items():
            name = f"CC-{code}-{version}"
            titles += [(name, f"CC {code} {version}"), (name, f"Creative Commons {title} {version}")]
            yield name, f"https://creativecommons.org/licenses/{code}/{version}"
    for name, title in titles:
        for reference in [title] if words(title) >= MIN_WORDS else [f"{lead} {title}" for lead in LEADS]:
            if words(reference) >= MIN_WORDS:
                yield name, reference
            else:
                yield from ((name, f"{verb} {reference}") for verb in VERBS)
    for name in dict.fromkeys(name for name, _ in titles):
        yield name, f"SPDX-License-Identifier: {name}"


#: (licence, wording); a licence has many.
WORDINGS = [*PASSAGES, *((name, text) for name, text in _references() if len(re.findall(r"\w+", text)) >= MIN_WORDS)]
