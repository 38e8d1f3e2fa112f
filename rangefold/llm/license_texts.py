"""Notice templates for detecting common licenses, as (SPDX identifier, text) pairs."""

# Common one-line statements and the opening text of standard headers. BSD-3-Clause includes the
# entire BSD-2-Clause header, so a BSD-3-Clause text matches both.
_LICENSE_STATEMENTS = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# GNU licenses as (SPDX identifier, title, version), and the two notice formats they share.
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
_GNU_TEMPLATES = (
    "{title}, version {version}",
    "{title} as published by the Free Software Foundation, either version {version} of the",
)

# Creative Commons licenses as (terms, title), and their short, long and URL notice formats.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-SA", "Attribution-ShareAlike"),
)
_CREATIVE_COMMONS_TEMPLATES = (
    "CC {terms} 4.0",
    "Creative Commons {title} 4.0 International",
    "creativecommons.org/licenses/{terms}/4.0",
)

_TEXT_NOTICES = (
    *_LICENSE_STATEMENTS,
    *(
        (spdx_id, template.format(title=title, version=version))
        for spdx_id, title, version in _GNU_LICENSES
        for template in _GNU_TEMPLATES
    ),
    *(
        (f"CC-{terms}-4.0", template.format(terms=terms, title=title))
        for terms, title in _CREATIVE_COMMONS_LICENSES
        for template in _CREATIVE_COMMONS_TEMPLATES
    ),
)
_SPDX_TAGS = tuple(
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(_TEXT_NOTICES)
)

NOTICES = _TEXT_NOTICES + _SPDX_TAGS
