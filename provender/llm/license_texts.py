"""Wordings by which texts name or quote a license: standard headers, short notices and passages of the full texts.

Names follow the SPDX list.  Passages are those that a license doesn't share with others.
"""

from __future__ import annotations


def _gnu(name: str, version: str, short: str) -> tuple[str, ...]:
    """Wordings that the licenses of the GNU family share."""
    return (
        f"under the terms of the {name} as published by the Free Software Foundation; either version {version} of the "
        "License, or (at your option) any later version",
        f"under the terms of the {name} version {version} as published by the Free Software Foundation",
        f"{name} version {version}",
        f"{name} v{version}",
        f"licensed under the {short}v{version}",
        f"licensed under the {short}-{version}",
        f"under the {short} version {version}",
    )


def _creative_commons(terms: str, short: str, version: str = "4.0", scope: str = "International") -> tuple[str, ...]:
    """Wordings that the licenses of Creative Commons share."""
    return f"Creative Commons {terms} {version} {scope}", f"Creative Commons {terms} {version} License", f"{short} {version}"


WORDINGS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License",
        "under the Apache License 2.0",
        "under the Apache 2.0 license",
        "Apache License Version 2.0, January 2004",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable "
        "copyright license to reproduce, prepare Derivative Works of",
    ),
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "distributed under an MIT license",
        "is MIT licensed",
    ),
    "BSD-2-Clause": ("under the BSD 2-Clause License", "under the Simplified BSD License", "under the 2-clause BSD license"),
    "BSD-3-Clause": (
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        "under the BSD 3-Clause License",
        "under the 3-clause BSD license",
        "under the New BSD License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "under the ISC License",
    ),
    "MPL-2.0": (
        "under the Mozilla Public License 2.0",
        "under the Mozilla Public License, Version 2.0",
        "Mozilla Public License Version 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "GPL-2.0": (*_gnu("GNU General Public License", "2", "GPL"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": (*_gnu("GNU General Public License", "3", "GPL"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "LGPL-2.1": (*_gnu("GNU Lesser General Public License", "2.1", "LGPL"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0": (*_gnu("GNU Lesser General Public License", "3", "LGPL"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "AGPL-3.0": (*_gnu("GNU Affero General Public License", "3", "AGPL"),
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    "CC0-1.0": (
        "has waived all copyright and related or neighboring rights to",
        "CC0 1.0 Universal",
        "under the CC0 license",
        "dedicated to the public domain under CC0",
    ),
    "CC-BY-4.0": _creative_commons("Attribution", "CC BY"),
    "CC-BY-3.0": _creative_commons("Attribution", "CC BY", "3.0", "Unported"),
    "CC-BY-SA-3.0": _creative_commons("Attribution-ShareAlike", "CC BY-SA", "3.0", "Unported"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "CC BY-SA"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "CC BY-NC"),
    "CC-BY-ND-4.0": _creative_commons("Attribution-NoDerivatives", "CC BY-ND"),
    "CC-BY-NC-SA-4.0": _creative_commons("Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "EPL-2.0": (
        "made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License v. 2.0",
        "Eclipse Public License - v 2.0",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0"),
    "Zlib": ("In no event will the authors be held liable for any damages arising from the use of this software",
             "under the zlib license"),
}
