"""Wording of common public licences: short notices, standard headers, grants of rights, and whole notices."""

MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
             "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
             "furnished to do so, subject to the following conditions: The above copyright notice and this "
             "permission notice shall be included in all copies or substantial portions of the Software.")
APACHE_GRANT = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                "compliance with the License. You may obtain a copy of the License at "
                "http://www.apache.org/licenses/LICENSE-2.0")
APACHE_TERMS = ("Unless required by applicable law or agreed to in writing, software distributed under the License is"
                " distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                "implied. See the License for the specific language governing permissions and limitations under the "
                "License.")
GPL3_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation, either version 3 of the "
              "License, or (at your option) any later version.")
GPL2_GRANT = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation; either version 2 of the "
              "License, or (at your option) any later version.")
AGPL3_GRANT = GPL3_GRANT.replace("GNU General", "GNU Affero General")
LGPL3_GRANT = GPL3_GRANT.replace("GNU General", "GNU Lesser General")
LGPL2_GRANT = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
               "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
               "License, or (at your option) any later version.")
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met:")
ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
             " is hereby granted, provided that the above copyright notice and this permission notice appear in "
             "all copies.")
MIT_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
                "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
                "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES"
                " OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN"
                " CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
GPL_WARRANTY = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
                "General Public License for more details. You should have received a copy of the GNU General Public "
                "License along with this program.")
AGPL_WARRANTY = GPL_WARRANTY.replace("GNU General", "GNU Affero General")
LGPL_WARRANTY = GPL_WARRANTY.replace("GNU General", "GNU Lesser General")
BSD_CLAUSES = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions "
               "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
               "notice, this list of conditions and the following disclaimer in the documentation and/or other "
               "materials provided with the distribution.")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
             " or promote products derived from this software without specific prior written permission.")
BSD_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
                "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
                "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
                "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
                "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
                "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
                "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF"
                " THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
ISC_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
                "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE "
                "AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
                "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE"
                " OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS "
                "SOFTWARE.")

#: (licence, wording). A licence may have several. Licences that differ in a word or two (Affero, Lesser, ShareAlike)
#: have the same kinds of wording each, so that a passage is always closest to its own.
LICENSE_TEXTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", MIT_GRANT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE_GRANT),
    ("Apache-2.0", APACHE_TERMS),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("GPL-3.0", GPL3_GRANT),
    ("GPL-2.0", GPL2_GRANT),
    ("AGPL-3.0", AGPL3_GRANT),
    ("LGPL-3.0", LGPL3_GRANT),
    ("LGPL-2.1", LGPL2_GRANT),
    ("BSD", BSD_GRANT),
    ("ISC", ISC_GRANT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
                     "License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("AGPL-3.0", f"{AGPL3_GRANT} {AGPL_WARRANTY}"),
    ("LGPL-3.0", f"{LGPL3_GRANT} {LGPL_WARRANTY}"),
    ("LGPL-2.1", f"{LGPL2_GRANT} {LGPL_WARRANTY.replace('This program', 'This library')}"),
    ("MIT", f"{MIT_GRANT} {MIT_WARRANTY}"),
    ("Apache-2.0", f"{APACHE_GRANT} {APACHE_TERMS}"),
    ("GPL-3.0", f"{GPL3_GRANT} {GPL_WARRANTY}"),
    ("GPL-2.0", f"{GPL2_GRANT} {GPL_WARRANTY}"),
    ("BSD-2-Clause", f"{BSD_GRANT} {BSD_CLAUSES} {BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_CLAUSES} {BSD_NAMES} {BSD_WARRANTY}"),
    ("ISC", f"{ISC_GRANT} {ISC_WARRANTY}"),
)
