"""Default notice templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Notice text for a ``license``. Templates in a ``family`` are near-identical, so only the best match is kept."""

    license: str
    family: str
    text: str


# Creative Commons license terms, keyed by abbreviation.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# GNU licenses as (SPDX identifier, name, version).
_GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]

# Standard notices and opening sentences of other licenses, keyed by SPDX identifier.
_NOTICES = {
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "All-Rights-Reserved": ["All rights reserved"],
}


def _cc_templates(terms: str, version: str) -> list[LicenseTemplate]:
    full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    texts = [
        f"Licensed under CC {terms} {version}",
        f"Creative Commons {full_name} {version}",
    ]
    return [LicenseTemplate(f"CC-{terms}-{version}", "CC", text) for text in texts]


def _gnu_templates(identifier: str, name: str, version: str) -> list[LicenseTemplate]:
    texts = [
        f"licensed under the GNU {name}, version {version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version}",
    ]
    return [LicenseTemplate(identifier, "GNU", text) for text in texts]


TEMPLATES = (
    *(
        LicenseTemplate(identifier, identifier, text)
        for identifier, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        template
        for terms in _CC_LICENSES
        for version in ("3.0", "4.0")
        for template in _cc_templates(terms, version)
    ),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _gnu_templates(*gnu_license)
    ),
)
