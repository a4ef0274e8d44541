"""Standard notices and opening clauses of common licenses, labelled by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference passage that identifies ``license``. Matching ignores case and punctuation.

    ``essentials`` lists the required phrases that must match exactly, such as a name or version.
    Each must be at least one shingle long.
    """

    license: str
    text: str
    essentials: tuple[str, ...] = ()


# Templates of up to this many words only name a license, so their entire text is required.
_MAX_SHORT_TEMPLATE_WORDS = 8

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_LICENSE_PASSAGES = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", _BSD_CLAUSES],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
}

# Abbreviation, title and version of each GNU license.
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", "1"),
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Library General Public License", "2"),
    ("LGPL", "GNU Lesser General Public License", "2"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
]

# Maps each Creative Commons license abbreviation to its full title.
_CREATIVE_COMMONS_TITLES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_gnu_templates() -> Iterator[LicenseTemplate]:
    for abbreviation, title, version in _GNU_LICENSES:
        spdx_id = f"{abbreviation}-{float(version)}"
        yield LicenseTemplate(
            spdx_id,
            f"you can redistribute it and/or modify it under the terms of the {title} as published "
            f"by the Free Software Foundation, either version {version} of the License",
            (title, f"either version {version}"),
        )
        yield LicenseTemplate(
            spdx_id,
            f"under the terms of the {title} as published by the Free Software Foundation, "
            f"version {version}",
            (title, f"Foundation, version {version}"),
        )
        yield LicenseTemplate(spdx_id, f"{title}, version {version}")
        yield LicenseTemplate(spdx_id, f"{title} v{version}")
        yield LicenseTemplate(spdx_id, f"GNU {abbreviation}, version {version}")
        yield LicenseTemplate(spdx_id, f"GNU {abbreviation} v{version}")
        yield LicenseTemplate(spdx_id, f"under the {abbreviation}v{version}")


def _build_creative_commons_templates() -> Iterator[LicenseTemplate]:
    for (terms, title), version in product(
        _CREATIVE_COMMONS_TITLES.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        spdx_id = f"CC-{terms}-{version}"
        title = (
            title if version >= "4.0" else title.replace("NoDerivatives", "NoDerivs")
        )
        yield LicenseTemplate(spdx_id, f"CC {terms} {version}")
        yield LicenseTemplate(spdx_id, f"Creative Commons {title} {version}")
        yield LicenseTemplate(
            spdx_id, f"creativecommons.org/licenses/{terms.lower()}/{version}"
        )


def _build_standard_templates() -> tuple[LicenseTemplate, ...]:
    base_templates = [
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in _LICENSE_PASSAGES.items()
        for text in texts
    ]
    templates = [
        *base_templates,
        *_build_gnu_templates(),
        *_build_creative_commons_templates(),
    ]
    templates += [
        LicenseTemplate(spdx_id, f"License-Identifier: {spdx_id}")
        for spdx_id, *_ in templates
    ]
    templates.append(LicenseTemplate("All-Rights-Reserved", "All rights reserved"))
    return tuple(
        (
            t._replace(essentials=(t.text,))
            if len(t.text.split()) <= _MAX_SHORT_TEMPLATE_WORDS
            else t
        )
        for t in dict.fromkeys(templates)
    )


STANDARD_TEMPLATES = _build_standard_templates()
