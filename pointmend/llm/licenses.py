"""Texts and names of widely used public licences, as their stewards publish them.

Long texts are files in ``license_texts``, named by licence. They are also known
without the appendix on how to apply them, and with the earlier addresses of
the Free Software Foundation. AGPL-3.0 and the CC BY family are known by name
only: their full texts are not among the files.
"""

from __future__ import annotations

import re
from importlib import resources

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

ZERO_BSD_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

END_OF_TERMS = "END OF TERMS AND CONDITIONS"
FSF_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301\s+USA"
FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]


def full_texts() -> list[tuple[str, str]]:
    """(license, text) of every file in ``license_texts``, in each form that it is known in."""
    texts = []
    for file in sorted(resources.files("pointmend.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        whole = file.read_text("utf-8")
        terms, end, _ = whole.partition(END_OF_TERMS)
        for text in [whole, terms, terms + end] if end else [whole]:
            forms = {text} | {re.sub(FSF_ADDRESS, address, text) for address in FSF_ADDRESSES}
            texts += [(file.name.removesuffix(".txt"), form) for form in sorted(forms)]
    return texts


TEXTS = [
    ("MIT", MIT),
    ("MIT", "MIT License\n\n" + MIT),
    ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("ISC", ISC_GRANT + "\n\n" + ISC_DISCLAIMER),
    ("ISC", "ISC License\n\n" + ISC_GRANT + "\n\n" + ISC_DISCLAIMER),
    ("0BSD", ZERO_BSD_GRANT + "\n\n" + ISC_DISCLAIMER),
    ("BSD-2-Clause", BSD_GRANT + "\n\n" + BSD_DISCLAIMER),
    ("BSD-2-Clause", "BSD 2-Clause License\n\n" + BSD_GRANT + "\n\n" + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_GRANT + "\n\n" + BSD_NAMES + "\n\n" + BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License\n\n" + BSD_GRANT + "\n\n" + BSD_NAMES + "\n\n" + BSD_DISCLAIMER),
    ("Apache-2.0", APACHE_NOTICE),
]

# What follows "licensed under" in a notice of one sentence, or "SPDX-License-Identifier:" in a tag.
NAMES = [
    ("MIT", ["MIT", "MIT License", "MIT/X11 License"]),
    ("ISC", ["ISC", "ISC License"]),
    ("Apache-2.0", ["Apache 2.0", "Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"]),
    ("BSD-2-Clause", ["BSD 2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License"]),
    ("MPL-2.0", ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"]),
    ("GPL-2.0", ["GPL-2.0-only", "GPL-2.0-or-later", "GPL v2", "GPLv2", "GPL-2.0", "GNU GPL version 2", "GNU General Public License, version 2", "GNU General Public License v2.0"]),
    ("GPL-3.0", ["GPL-3.0-only", "GPL-3.0-or-later", "GPL v3", "GPLv3", "GPL-3.0", "GNU GPL version 3", "GNU General Public License, version 3", "GNU General Public License v3.0"]),
    ("LGPL-3.0", ["LGPL-3.0-only", "LGPL-3.0-or-later", "LGPLv3", "LGPL-3.0", "GNU Lesser General Public License, version 3"]),
    ("AGPL-3.0", ["AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3", "AGPL-3.0", "GNU Affero General Public License, version 3"]),
    ("CC0-1.0", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]),
    ("CC-BY-4.0", ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA-4.0", ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-4.0", ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"]),
    ("CC-BY-ND-4.0", ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"]),
    ("CC-BY-NC-SA-4.0", ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-ND-4.0", ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"]),
]
