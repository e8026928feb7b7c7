"""Licence notice templates used by the licence scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice and the key phrases a passage must contain to match it.

    If ``key_phrases`` is empty, the full text is required. Matches of ``is_base`` templates are
    counted and reported separately.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    is_base: bool = False

    @property
    def mandatory(self) -> tuple[str, ...]:
        """The phrases required for a match."""
        return self.key_phrases or (self.text,)


# Short licence references, followed by the opening text of standard licence notices.
TEMPLATES = (
    LicenceTemplate("mit", "under the MIT license", is_base=True),
    LicenceTemplate("apache-2", "Apache License, Version 2", is_base=True),
    LicenceTemplate("cc-by-nc", "CC BY-NC", is_base=True),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by", "CC BY 4.0"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenceTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenceTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenceTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenceTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
    LicenceTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenceTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenceTemplate("lgpl", "GNU Lesser General Public License"),
    LicenceTemplate("agpl-3", "GNU Affero General Public License"),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("permission is hereby granted, free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("permission to use, copy, modify", "with or without fee"),
    ),
    *(
        LicenceTemplate(
            f"gpl-{version}",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            f"License as published by the Free Software Foundation, either version {version} of "
            "the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenceTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
