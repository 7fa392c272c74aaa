"""Catalog of known license texts and notices, keyed by SPDX identifier.

Short permissive licenses and standard file headers are defined here. Longer licenses are stored in
`license_texts`, one file per identifier. Licenses without a full text are matched by their notices.
"""

import re
from importlib.resources import files

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.
"""
_GNU_COPY = "You should have received a copy of the {name} along with this {work}. If not, {source}"
_FSF_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)

# Matches the boundary between the terms and the informational appendix, which many copies omit.
_APPENDIX = re.compile(
    r"(?<=END OF TERMS AND CONDITIONS)|For more information, please refer to"
)

_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Zlib": _ZLIB,
}

# License aliases used in titles and notices, in addition to the SPDX identifier.
_NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": [],
    "Zlib": ["zlib License"],
}
_GNU_FAMILY = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def get_license_texts() -> list[tuple[str, str]]:
    """Return (SPDX id, text) pairs for all notices and for full texts with and without titles."""
    aliases_by_id = dict(_NAMES)
    texts = [*_TEXTS.items(), *_load_full_texts()]
    for short_name, (name, versions) in _GNU_FAMILY.items():
        for version in versions:
            texts += [
                (f"{short_name}-{version}-or-later", text)
                for text in _build_gnu_headers(name, version)
            ]
            aliases = [
                f"{title} {version_prefix}{number}"
                for title in (name, short_name, f"GNU {short_name}")
                for version_prefix in ("version ", "v", "")
                for number in sorted({version, version.removesuffix(".0")})
            ]
            aliases_by_id[f"{short_name}-{version}-only"] = aliases
            aliases_by_id[f"{short_name}-{version}-or-later"] = [
                f"{alias} or later" for alias in aliases
            ]
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            title = f"Creative Commons {terms} {version}"
            aliases_by_id[f"CC-{variant}-{version}"] = [
                title,
                f"{title} License",
                f"{title} {scope} License",
            ]

    catalog = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for spdx_id, aliases in aliases_by_id.items():
        catalog += [(spdx_id, f"Licensed under {name}") for name in (spdx_id, *aliases)]
        catalog.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
    for spdx_id, text in texts:
        titles = [
            article + name
            for name in _NAMES.get(spdx_id, [])
            for article in ("", "The ")
        ]
        catalog += [(spdx_id, f"{title}{text}") for title in ("", *titles)]
    return catalog


def _load_full_texts() -> list[tuple[str, str]]:
    """Load each text in `license_texts`, plus a variant without the appendix if it has one."""
    texts = []
    for file in sorted((files(__package__) / "license_texts").iterdir(), key=str):
        spdx_id = file.name.removesuffix(".txt")
        text = "\n" + file.read_text(encoding="utf-8")
        texts.append((spdx_id, text))
        if appendix := _APPENDIX.search(text):
            texts.append((spdx_id, text[: appendix.start()]))
    return texts


def _build_gnu_headers(name: str, version: str) -> list[str]:
    """Build GNU file headers for programs and libraries, with each common ending and with none."""
    sources = ["see <http://www.gnu.org/licenses/>."]
    sources += [
        f"write to the Free Software Foundation, Inc., {address}."
        for address in _FSF_ADDRESSES
    ]
    headers = []
    for work in ("program", "library"):
        grant = _GNU_HEADER.format(
            name=name, work=work, version=version.removesuffix(".0")
        )
        endings = [
            _GNU_COPY.format(name=name, work=work, source=source) for source in sources
        ]
        headers += [grant + ending for ending in (*endings, "")]
    return headers
