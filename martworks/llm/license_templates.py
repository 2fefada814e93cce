"""Short notices and telling passages of common licences, as their publishers word them.

The GNU licences share most of their notice. Their passages are kept short, so that the
licence's name decides which one a document holds.
"""

TEMPLATES = {
    "All rights reserved": "All rights reserved.",
    "MIT notice": "Released under the MIT License.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": "Unless required by applicable law or agreed to in writing, software distributed under the License "
    'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "CC0-1.0 notice": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0": "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
    "surrenders all of Affirmer's Copyright and Related Rights",
    "CC BY-NC 4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC BY 4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC BY-SA 4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}
