"""Licence notice templates used by the licence scanner."""

import re
import string
from dataclasses import dataclass

# Matches a word in ASCII-lowercased text: a run of digits, a to z, and non-ASCII characters.
LICENCE_WORD_PATTERN = "[0-9a-z\u0080-\U0010ffff]+"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_licence(text: str) -> list[str]:
    """Split text into words using the same rules as the licence scanner."""
    return re.findall(LICENCE_WORD_PATTERN, text.translate(_TO_LOWER))


@dataclass(frozen=True)
class LicenceTemplate:
    """A notice template that identifies the licence ``label``.

    Double braces in ``text`` mark key phrases, which must match word for word. Without braces,
    the whole text is a single key phrase.
    """

    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.words or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"A template and its key phrases need words: {self.text!r}"
            )

    @property
    def words(self) -> list[str]:
        return tokenize_licence(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The key phrases as (word offset, words) pairs."""
        phrases = [
            (
                len(tokenize_licence(self.text[: match.start()])),
                tokenize_licence(match[1]),
            )
            for match in re.finditer(r"\{\{(.*?)\}\}", self.text, re.DOTALL)
        ]
        return phrases or [(0, self.words)]


# Licence names that count as a match wherever they appear.
BASE_PHRASES = (
    LicenceTemplate("mit", "MIT License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("gpl", "General Public License"),
)

# The standard notices and short names of widely used public licences.
NOTICES = (
    LicenceTemplate("agpl", "GNU {{Affero General Public License}}"),
    LicenceTemplate(
        "apache",
        "You may obtain a copy of the License at http://www.{{apache.org/licenses}}",
    ),
    LicenceTemplate(
        "bsd",
        "{{Redistribution and use}} in {{source and binary forms}}, with or without modification,"
        " are permitted provided that the following conditions are met",
    ),
    LicenceTemplate("cc-by", "Licensed under {{CC BY 4.0}}"),
    LicenceTemplate(
        "cc-by", "{{Creative Commons Attribution 4.0}} International License"
    ),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nc", "Creative Commons {{Attribution-NonCommercial}}"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-nd", "Creative Commons {{Attribution-NoDerivatives}}"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-sa", "Creative Commons {{Attribution-ShareAlike}}"),
    LicenceTemplate("cc0", "{{CC0 1.0}} Universal"),
    LicenceTemplate("epl", "Eclipse Public License"),
    LicenceTemplate(
        "gpl",
        "This program is {{free software}}: you can redistribute it and/or modify it under the"
        " terms of the {{GNU GPL}}",
    ),
    LicenceTemplate(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose"
        " {{with or without fee}} is hereby granted",
    ),
    LicenceTemplate("lgpl", "GNU {{Lesser General Public License}}"),
    LicenceTemplate(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {{without restriction}}",
    ),
    LicenceTemplate("mpl", "Mozilla Public License"),
    LicenceTemplate("proprietary", "All rights reserved"),
    LicenceTemplate(
        "unlicense",
        "This is free and {{unencumbered software}} released into the {{public domain}}",
    ),
)
