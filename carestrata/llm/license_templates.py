"""Templates for license scanning: common license names, SPDX tags and standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies the license `label`.

    All `key_phrases`, which are substrings of `text`, must match word for word; if there are none, the
    whole text must. Words may shift by up to `slack` positions, for example after an inserted name or year.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    slack: int = 0


def mention_template(label: str, phrase: str) -> LicenseTemplate:
    """Build a template that matches only where the words of `phrase` appear consecutively."""
    return LicenseTemplate(phrase, label, phrase)


def _notice_template(label: str, text: str, *key_phrases: str) -> LicenseTemplate:
    return LicenseTemplate(f"{label} notice", label, text, key_phrases, slack=12)


def _spdx_operand_template(label: str, operator: str) -> LicenseTemplate:
    """Build a template for an identifier that follows an operator in an SPDX expression, as in `MIT AND GPL-3.0-only`."""
    phrases = ("spdx-license-identifier", f"{operator} {label}")
    return LicenseTemplate(
        f"spdx {operator} {label}", label, " ".join(phrases), phrases, slack=12
    )


# Version-independent names of the four most common license families.
FAMILY_MENTIONS = (
    mention_template("gpl", "gnu general public license"),
    mention_template("apache", "apache license"),
    mention_template("cc-by", "cc by"),
    mention_template("mit", "mit license"),
)

# Names of specific licenses and usage terms.
_LICENSE_NAMES = {
    "agpl": ["gnu affero general public license"],
    "all-rights-reserved": ["all rights reserved"],
    "apache-2.0": ["apache license version 2.0", "apache license 2.0"],
    "bsd-2-clause": ["bsd 2-clause", "2-clause bsd"],
    "bsd-3-clause": ["bsd 3-clause", "3-clause bsd"],
    "cc-by": ["creative commons attribution", "creativecommons.org/licenses/by"],
    "cc-by-nc": [
        "cc by-nc",
        "attribution-noncommercial",
        "creativecommons.org/licenses/by-nc",
    ],
    "cc-by-nc-nd": ["cc by-nc-nd", "attribution-noncommercial-noderivatives"],
    "cc-by-nc-sa": ["cc by-nc-sa", "attribution-noncommercial-sharealike"],
    "cc-by-nd": [
        "cc by-nd",
        "attribution-noderivatives",
        "creativecommons.org/licenses/by-nd",
    ],
    "cc-by-sa": [
        "cc by-sa",
        "attribution-sharealike",
        "creativecommons.org/licenses/by-sa",
    ],
    "cc0-1.0": ["cc0 1.0", "creativecommons.org/publicdomain/zero"],
    "epl": ["eclipse public license"],
    "gfdl": ["gnu free documentation license"],
    "gpl-2.0": ["gnu general public license version 2", "gnu gpl v2", "gplv2"],
    "gpl-3.0": ["gnu general public license version 3", "gnu gpl v3", "gplv3"],
    "isc": ["isc license"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    "mpl": ["mozilla public license"],
}

# Lowercased identifiers from the SPDX license list.
_SPDX_IDS = """agpl-3.0 apache-2.0 bsd-2-clause bsd-3-clause bsl-1.0 epl-2.0 gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0
mit mpl-2.0 unlicense zlib""".split()

# The standard GNU file header notice, and the title and version that each license substitutes into it.
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Grant clauses of licenses that are more often quoted than named, with their distinguishing key phrases.
_NOTICES = (
    _notice_template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache License",
        "except in compliance with",
    ),
    _notice_template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        "Redistribution and use in source and binary forms",
        "must retain",
    ),
    _notice_template(
        "bsd-3-clause",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
        "endorse or promote products derived from",
        "prior written permission",
    ),
    _notice_template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "with or without fee is hereby granted",
        "appear in all copies",
    ),
    _notice_template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
        "Permission is hereby granted, free of charge",
        "without restriction",
    ),
    _notice_template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        "Mozilla Public License, v. 2.0",
    ),
    _notice_template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
        "free and unencumbered software",
        "into the public domain",
    ),
    _notice_template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this
        software must not be misrepresented""",
        "alter it and redistribute it freely",
        "must not be misrepresented",
    ),
)

_MENTIONS = (
    *FAMILY_MENTIONS,
    *(
        mention_template(label, phrase)
        for label, phrases in _LICENSE_NAMES.items()
        for phrase in phrases
    ),
)

TEMPLATES = (
    *_MENTIONS,
    *(
        mention_template(mention.label, mention.text.replace(" license", " licence"))
        for mention in _MENTIONS
        if " license" in mention.text
    ),
    *(
        mention_template(label, f"spdx-license-identifier: {label}")
        for label in _SPDX_IDS
    ),
    *(
        _spdx_operand_template(label, operator)
        for label in _SPDX_IDS
        for operator in ("and", "or")
    ),
    *(
        _notice_template(
            label,
            _GNU_NOTICE.format(title, version),
            title,
            f"version {version}",
            "you can redistribute it",
        )
        for label, (title, version) in _GNU_LICENCES.items()
    ),
    *_NOTICES,
)
