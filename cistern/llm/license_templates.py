"""License names and notice templates used by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to search for and the label assigned to its matches.

    If ``phrase`` is true, all words must appear consecutively and in order. Otherwise, the
    template matches any text block that contains enough of its words, in any order.
    """

    label: str
    text: str
    phrase: bool = False


# Common short names of public licenses.
NAMES = (
    Template("agpl", "Affero General Public License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("bsd", "BSD License", phrase=True),
    Template("cc-by", "CC BY", phrase=True),
    Template("cc-by", "Creative Commons Attribution", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
    Template("cc-by-nd", "CC BY-ND", phrase=True),
    Template("cc-by-sa", "CC BY-SA", phrase=True),
    Template("cc0", "CC0 1.0", phrase=True),
    Template("gpl", "General Public License", phrase=True),
    Template("lgpl", "Lesser General Public License", phrase=True),
    Template("mit", "MIT License", phrase=True),
    Template("mpl", "Mozilla Public License", phrase=True),
    Template("reserved", "All rights reserved", phrase=True),
)

# The opening sentences of each license's standard notice.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = NAMES + NOTICES
