"""Reference texts for the license scanner, as (label, text) pairs. Matching ignores case and punctuation."""

# License names that are reported wherever the full phrase occurs.
BASE_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

_GNU_NOTICE_TEMPLATE = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by
    the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""

# Full names of the GNU and Creative Commons licenses, keyed by label.
_GNU_LICENSE_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CC_LICENSE_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses, standard notices and short names of widely used public licenses.
TEMPLATES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    ("mpl", "Mozilla Public License"),
    ("bsd", "BSD License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved."),
    *(
        (label, _GNU_NOTICE_TEMPLATE.format(name))
        for label, name in _GNU_LICENSE_NAMES.items()
    ),
    *_GNU_LICENSE_NAMES.items(),
    *((label, f"Creative Commons {name}") for label, name in _CC_LICENSE_NAMES.items()),
    *(
        (label, f"{label} {version}")
        for label in _CC_LICENSE_NAMES
        for version in ("2.0", "3.0", "4.0")
    ),
    *(
        (label, f"SPDX-License-Identifier: {label}")
        for label in ("mit", "apache", "bsd", "isc", "mpl", *_GNU_LICENSE_NAMES)
    ),
)
