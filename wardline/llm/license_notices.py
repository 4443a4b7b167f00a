"""The names and standard notices of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template. Notices in a `family` have similar wording, so only the best match is used."""

    label: str
    family: str
    text: str


# Maps exact license name phrases to labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version of the License, or (at your option) any "
    "later version."
)
_CREATIVE_COMMONS_TERMS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Each license's opening sentence or officially recommended notice, with version numbers removed.
NOTICES = (
    *(
        Notice(label, "gnu", _GNU_GRANT.format(name))
        for label, name in _GNU_NAMES.items()
    ),
    *(
        Notice(label, "gnu", f"GNU {name} Public License")
        for label, name in _GNU_NAMES.items()
    ),
    *(
        Notice(label, "cc", f"Creative Commons {terms}")
        for label, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
    *(Notice(label, "cc", f"Licensed {label}") for label in _CREATIVE_COMMONS_TERMS),
    Notice("cc0", "cc0", "CC0 Public Domain Dedication"),
    Notice(
        "apache",
        "apache",
        'Licensed under the Apache License, Version (the "License"); you may not use this file except in compliance '
        "with the License.",
    ),
    Notice(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Notice(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Notice(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Notice(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Notice(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Notice("all-rights-reserved", "all-rights-reserved", "All rights reserved."),
)
