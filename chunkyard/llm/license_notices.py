"""Default notice templates for license scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice's standard ``wording`` and the match criteria for assigning its ``label``.

    Words found at their expected positions must account for at least ``min_coverage`` of the
    template's total weight. All ``key_phrases`` must appear verbatim in or near the matched span.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()
    min_coverage: float = 0.6


# Names of the three common license families. Any mention of one assigns its label to the text.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit", "mit license", min_coverage=1.0),
    LicenseTemplate("apache", "apache license", min_coverage=1.0),
    LicenseTemplate("gpl", "general public license", min_coverage=1.0),
)

# Opening sentences of licenses and the short notices that refer to them, labelled by SPDX id.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "2.0"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("gnu general public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("gnu general public", "version 3"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("gnu general public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("gnu general public", "version 3"),
    ),
    LicenseTemplate(
        "lgpl", "the GNU Lesser General Public License", ("lesser general public",)
    ),
    LicenseTemplate(
        "agpl", "the GNU Affero General Public License", ("affero general public",)
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("cc0 1.0",)),
    LicenseTemplate("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4.0",), 0.4),
    LicenseTemplate(
        "cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by-sa 4.0",), 0.4
    ),
    LicenseTemplate(
        "cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by-nc 4.0",), 0.4
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved", min_coverage=1.0),
)
