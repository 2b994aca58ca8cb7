"""Default licence notice templates for the licence scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled licence notice. `exact` requires a word-for-word match instead of a fuzzy one."""

    label: str
    text: str
    exact: bool = False


EXACT_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", exact=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
)

# GNU licences: label -> (variant, version).
_GNU = {
    "gpl-2": ("", "2"),
    "gpl-3": ("", "3"),
    "lgpl-2.1": ("Lesser", "2.1"),
    "lgpl-3": ("Lesser", "3"),
    "agpl-3": ("Affero", "3"),
}

# Creative Commons licences: short name -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# SPDX identifiers by label.
_SPDX = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd-2": "BSD-2-Clause",
    "bsd-3": "BSD-3-Clause",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
}

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The standard text used to grant or reference each public licence.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    LicenseTemplate(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License.""",
    ),
    LicenseTemplate("bsd-2", _BSD_CLAUSES),
    LicenseTemplate(
        "bsd-3",
        f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(label, text)
        for label, (variant, version) in _GNU.items()
        for text in (
            f"GNU {variant} General Public License, version {version}",
            f"""you can redistribute it and/or modify it under the terms of the GNU {variant} General
            Public License as published by the Free Software Foundation, either version {version} of
            the License""",
        )
    ),
    *(
        LicenseTemplate(f"cc-{short_name.lower()}", text)
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for text in (
            f"CC {short_name} 3.0",
            f"CC {short_name} 4.0",
            f"Creative Commons {full_name} 4.0",
        )
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}")
        for label, spdx_id in _SPDX.items()
    ),
)

TEMPLATES = (*EXACT_PHRASES, *NOTICES)
