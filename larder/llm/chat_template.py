"""Chat turn markers, and escaping for markers that appear inside a turn's text."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    r"""The format of a turn: ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their
    first character: ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``. Other backslashes
    are left unchanged to preserve code and formulas.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.control_strings
        start_chars = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            is_prefix = any(
                other.startswith(control) for other in controls if other != control
            )
            if (
                len(control) < 2
                or "\\" in control
                or start_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped apart from the other controls"
                )

    @property
    def markers(self) -> list[str]:
        return [self.turn_start, self.text_start, self.turn_end]

    @property
    def control_strings(self) -> list[str]:
        return sorted({*self.markers, *self.reserved})

    def escape(self, text: Column) -> Column:
        escape_pattern = "|".join(
            rf"{first}(?=\\*{rest})" for first, rest in self._patterns()
        )
        return F.regexp_replace(text, escape_pattern, r"$0\\")

    def unescaper(self) -> re.Pattern:
        """Return a regex that matches only the backslashes inserted by ``escape``."""
        return re.compile(
            "|".join(
                rf"\\(?<={first}\\)(?=\\*{rest})" for first, rest in self._patterns()
            )
        )

    def turn_pattern(self) -> re.Pattern:
        """Return a regex that matches a formatted turn and captures its escaped role and text."""
        return re.compile("(.*?)".join(map(re.escape, self.markers)), re.DOTALL)

    def _patterns(self) -> list[tuple[str, str]]:
        return [
            (re.escape(text[0]), re.escape(text[1:])) for text in self.control_strings
        ]
