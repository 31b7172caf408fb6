"""Wordings of well-known licenses: short phrases that name one, and notices that projects put into their files."""

# Phrases that name a license, by label.
PHRASES = {
    "mit": ["under the MIT license"],
    "apache-2": ["Apache License version 2"],
    "cc-by-nc": ["CC BY NC"],
}

# Further phrases that name a license.
NAMES = {
    "gpl-3": ["GNU General Public License version 3", "GPL version 3"],
    "gpl-2": ["GNU General Public License version 2", "GPL version 2"],
    "lgpl": ["GNU Lesser General Public License"],
    "agpl-3": ["GNU Affero General Public License"],
    "mpl-2": ["Mozilla Public License version 2"],
    "bsd-2": ["BSD 2 clause license", "2 clause BSD license"],
    "bsd-3": ["BSD 3 clause license", "3 clause BSD license"],
    "cc-by-sa": ["CC BY SA", "Creative Commons Attribution ShareAlike"],
    "cc-by-nc": ["Creative Commons Attribution NonCommercial"],
    "cc0": ["CC0 1 0 Universal"],
}

# Notices, which are often reworded a little.
NOTICES = {
    "mit": ["""
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""],
    "apache-2": ["""
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""],
    "isc": ["""
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "bsd-2": ["""
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution."""],
    "bsd-3": ["""
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""],
    "gpl-3": ["""
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""],
    "gpl-2": ["""
        This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
        later version."""],
    "mpl-2": ["""
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "unlicense": ["""
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""],
}
