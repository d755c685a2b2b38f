"""Templates for detecting common licenses: names, standard notices and short license texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled license text. Phrases must match in full, while longer texts may match partially."""

    label: str
    text: str
    is_phrase: bool = False
    is_base: bool = False


# Base phrases reported by every scan, keyed by label.
_BASE_PHRASES = {
    "cc-by": "CC BY",
    "gpl": "General Public License",
    "reserved": "All rights reserved",
}

# License names, keyed by label. Each label is also matched as an SPDX identifier.
_LICENSE_NAMES = {
    "agpl-3.0": ("Affero General Public License", "AGPLv3"),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd-2-clause": ("BSD 2-Clause", "Simplified BSD License"),
    "bsd-3-clause": ("BSD 3-Clause", "New BSD License"),
    "bsl-1.0": ("Boost Software License",),
    "cc-by": ("Creative Commons Attribution", "creativecommons.org/licenses/by"),
    "cc-by-nc": (
        "CC BY-NC",
        "Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ),
    "cc0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero"),
    "epl": ("Eclipse Public License",),
    "gpl-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "gpl-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "isc": ("ISC License",),
    "lgpl": ("Lesser General Public License", "Library General Public License"),
    "mit": ("MIT License", "MIT Licence"),
    "mpl-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License 2.0"),
    "unlicense": ("The Unlicense",),
    "zlib": ("zlib License",),
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
    any way out of the use of this software, even if advised of the possibility of such damage."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but without any warranty;
    without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU {name} for
    more details. You should have received a copy of the GNU {name} along with this program."""

# Published texts of short licenses and standard file headers of long ones, keyed by label.
_LICENSE_NOTICES = {
    "agpl-3.0": _GNU_NOTICE.format(name="Affero General Public License", version="3"),
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "as is" basis, without warranties or conditions of any kind,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "bsd-2-clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "gpl-2.0": _GNU_NOTICE.format(name="General Public License", version="2"),
    "gpl-3.0": _GNU_NOTICE.format(name="General Public License", version="3"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The
        software is provided "as is" and the author disclaims all warranties with regard to this software including all
        implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
        direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
        profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection
        with the use or performance of this software.""",
    "lgpl": _GNU_NOTICE.format(name="Lesser General Public License", version="2.1"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express
        or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose
        and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or
        other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection
        with the Software or the use or other dealings in the Software.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software. Permission is granted to anyone to use
        this software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions: The origin of this software must not be misrepresented; you must not
        claim that you wrote the original software.""",
}

TEMPLATES = (
    *(
        Template(label, text, is_phrase=True, is_base=True)
        for label, text in _BASE_PHRASES.items()
    ),
    *(
        Template(label, name, is_phrase=True)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {label}", is_phrase=True)
        for label in _LICENSE_NAMES
    ),
    *(Template(label, text) for label, text in _LICENSE_NOTICES.items()),
)
