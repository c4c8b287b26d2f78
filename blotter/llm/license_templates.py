"""License text templates used by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text and the license it identifies. Matching ignores case and punctuation."""

    name: str
    label: str
    text: str


# Names of the three most common software licenses.
COMMON_NAMES = (
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
)

# Names and short identifiers of other licenses.
OTHER_NAMES = (
    Template("agpl-name", "agpl", "Affero General Public License"),
    Template("bsd-name", "bsd", "BSD License"),
    Template("bsd-2-name", "bsd", "BSD-2-Clause"),
    Template("bsd-3-name", "bsd", "BSD-3-Clause"),
    Template("cc-by-name", "cc-by", "CC BY 4.0"),
    Template("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd-name", "cc-by-nd", "CC BY-ND 4.0"),
    Template("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    Template("cc0-name", "cc0", "CC0 1.0"),
    Template("lgpl-name", "lgpl", "Lesser General Public License"),
    Template("mpl-name", "mpl", "Mozilla Public License"),
    Template("reserved-mark", "rights-reserved", "All rights reserved"),
)

# Grant clauses of the standard license notices, as published by the license stewards.
NOTICES = (
    Template(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    Template(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
