"""Texts, names and notices of well-known licences, as published, and digests of the long texts."""

# Names by which notices call each licence.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "the Apache 2.0 License"],
    "MIT": ["the MIT License", "MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the MPL 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

# Sentences that put a work under a named licence.
NOTICES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "This work is licensed under {}.",
    "This software is released under {}.",
    "This project is licensed under {}.",
    "License: {}.",
]

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Whole licence texts and file headers.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

""" + _WARRANTY,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

""" + _WARRANTY,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_WARRANTY,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_WARRANTY,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
}

# SHA-256 and length of the canonical form (see ``bourse.llm.licenses``) of long licence texts: whole, and
# without what follows the terms, each with its own title and without one.  A change of the canonical
# form needs new digests.
DIGESTS = {
    "Apache-2.0": [
        ("4a6318c7afd8feed8c4463ea5ae0f2f609d433928a8b17f31104c8e7743de2c5", 9888),
        ("b93faad605f4e5d56d92cb01789c993887913c893e441b2305b4f880a9cead93", 8871),
        ("4d82b1bff1ec74deb3a29bbe890a43fcd5d6d11ae4b24b20d2c0ef74a1b12809", 8843),
        ("1d0a3190e313c7276885cb69caa894144e6aa54cb9d65646350eceac54a7008a", 9818),
        ("dd6b373e28950376ea177a601b11ba7f0238e579d5802f43e69921c313c82549", 8773),
        ("fc9db7a0164e7200da89e02c3227560cc6bf5b50226261135c541f76ac8098f9", 8801),
    ],
    # Editions that differ in the address of the Free Software Foundation.
    "GPL-2.0": [
        ("efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821", 17117),
        ("e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34", 14483),
        ("6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808", 14455),
        ("58f387b55eb95a9c5a6ef16e9064e1bfa9420a69181c677ee6eddf6ed1397cfd", 17107),
        ("b1abfb46077acd6c0450274e16fe4cb4610ec546c090c5977a069c5f74340774", 14478),
        ("78e9c9f811bd1ba04ed6d619d3e51a759305d2f124cee9defa3535ba4a24bd25", 14450),
        ("aa997bc1c3422ccdc7ccabdc6f9aaa9ce2ebeed7be208887d2b13ff901326c75", 17085),
        ("c2eea7a9d82a254e540a96d8107801d93d00bcef2742a78b7e8e8d0c0efcbd1c", 14456),
        ("031ce0347a7bfaa9fea9fb34dc0def0f70d366e9b6aeab50cf9537178d0d9d50", 14428),
        ("4767c85efb312bbe244abef9b752be38b44e810f05ed9bfae182caf068d13fd3", 17070),
        ("a268f9c0a6d81f308a4286dac3b04b899da32e1ba02acf6eb78972ce623846e1", 14408),
        ("8fa94d3d812775805528fff117ea835ed908322b039e129b957550c1e107d3e2", 14436),
    ],
    "GPL-3.0": [
        ("a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68", 33409),
        ("ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636", 30968),
        ("092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191", 30940),
        ("c50bb15c5f5e96b27d60ee792a7db1637c2e416eb98869999aab5af68506cd64", 33359),
        ("ce818a0d5cb7a9a9261f63641713dbb4ca4750284738a6c3f546d86d81a541d2", 30890),
        ("4868f466a3292b095d887ce2ca00548d3969efb48c33f6aced9a20c59f578c19", 30918),
    ],
    "LGPL-3.0": [
        ("aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be", 7104),
        ("13980739d6423be0921994d8ce3ce547437735b0e6733161f70b19c962f194b7", 7047),
    ],
    "MPL-2.0": [
        ("4544af666fc42fe3ea03e86d5db9fef4f4c41c50c15f04550119fdb67822747b", 14354),
        ("075fcdf87448c49dbad8c5f7963f0eb6907a3d8eae1b431ba2988508499ec0de", 13661),
        ("8ff6649ce973d30e6c42a1a9471ec60a4f4259b35c09dfa90116808598ef2e3e", 14319),
        ("8f27174c93cb7f68399e5e71af858fdef9c2151b9de96b0dd9bab40a165711b3", 13626),
    ],
    "CC0-1.0": [
        ("cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e", 6691),
        ("13a06619caac563ef75dbb6b16c7b185cd8a7255a4c7134aecf15ed03eeb0b9e", 6645),
    ],
    "CC-BY-SA-4.0": [
        ("6fd32d7fe30fa66c101714769c97e3e375bdf90cc19532508e2dfb4d98a92a9d", 17455),
        ("c44155d183c7aea6e4ce8984e20af09e5faf19f5a9f4796e08a6a3658aeac685", 13749),
    ],
}
