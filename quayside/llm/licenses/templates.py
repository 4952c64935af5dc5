"""Licence name and notice templates used by the scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence `label` and the text to match. Names must match in full; notices may match partially."""

    label: str
    text: str
    is_name: bool = False


# The names of the most common licences.
COMMON_NAMES = (
    LicenseTemplate("gpl", "gnu general public license", is_name=True),
    LicenseTemplate("apache", "apache license", is_name=True),
    LicenseTemplate("cc-by", "cc by", is_name=True),
    LicenseTemplate("mit", "mit license", is_name=True),
)

# The names of other licences and usage restrictions.
OTHER_NAMES = (
    LicenseTemplate("agpl", "gnu affero general public license", is_name=True),
    LicenseTemplate("lgpl", "gnu lesser general public license", is_name=True),
    LicenseTemplate("gfdl", "gnu free documentation license", is_name=True),
    LicenseTemplate("mpl", "mozilla public license", is_name=True),
    LicenseTemplate("epl", "eclipse public license", is_name=True),
    LicenseTemplate("bsd", "bsd license", is_name=True),
    LicenseTemplate("cc-by", "creative commons attribution", is_name=True),
    LicenseTemplate("cc-by-nc", "cc by nc", is_name=True),
    LicenseTemplate("cc-by-nd", "cc by nd", is_name=True),
    LicenseTemplate("cc-by-sa", "cc by sa", is_name=True),
    LicenseTemplate("cc0", "cc0 1.0", is_name=True),
    LicenseTemplate("all-rights-reserved", "all rights reserved", is_name=True),
)

# The standard notices and grants of public licences.
NOTICES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ),
    *(
        LicenseTemplate(
            label,
            f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
            as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
            version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
            even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
            details.""",
        )
        for label, name in (
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        )
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
