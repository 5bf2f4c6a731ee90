"""Column expressions to render a chat template and parse it back losslessly.

    <s>[SYSTEM_PROMPT]system[/SYSTEM_PROMPT][INST]user[/INST]assistant</s>[ROLE]tool[/ROLE]42[/TURN]

Control strings inside a text or role name are escaped by replacing their first character with an
entity, so that message content cannot open or close a turn.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BEGIN = "<s>"
# Opening and closing markers by role. Turns with any other role include the role name explicitly.
MARKERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
OTHER_CLOSE = "[/TURN]"
ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

_CLOSING_MARKERS = [*(closer for _, closer in MARKERS.values()), OTHER_CLOSE]
_OPENING_MARKERS = [
    BEGIN,
    *(opener for opener, _ in MARKERS.values() if opener),
    ROLE_OPEN,
    ROLE_CLOSE,
]
CONTROL_STRINGS = (*_OPENING_MARKERS, *_CLOSING_MARKERS)


def escape(text: Column) -> Column:
    """Escape the control strings in ``text``, escaping any existing entities first."""
    for character, entity in ENTITIES.items():
        reserved = (*CONTROL_STRINGS, *ENTITIES.values())
        suffix_pattern = "|".join(
            re.escape(word[1:]) for word in reserved if word[0] == character
        )
        text = F.regexp_replace(text, f"\\{character}(?={suffix_pattern})", entity)
    return text


def unescape(text: Column) -> Column:
    """Restore text that was escaped with ``escape``."""
    for character, entity in reversed(ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def render_turn(role: Column, text: Column) -> Column:
    """Escape a turn's text and wrap it in the markers for its role."""
    prefix = F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE))
    suffix = F.lit(OTHER_CLOSE)
    for role_name, (opener, closer) in MARKERS.items():
        prefix = F.when(role == role_name, opener).otherwise(prefix)
        suffix = F.when(role == role_name, closer).otherwise(suffix)
    return F.concat(prefix, escape(text), suffix)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs."""

    def strip_markers(turn: Column, opener: str, closer: str) -> Column:
        return F.substring(
            turn, F.lit(len(opener) + 1), F.length(turn) - len(opener + closer)
        )

    def parse_turn(turn: Column) -> Column:
        role_and_text = strip_markers(turn, ROLE_OPEN, OTHER_CLOSE)
        role, text = (
            F.substring_index(role_and_text, ROLE_CLOSE, side) for side in (1, -1)
        )
        for role_name, (opener, closer) in MARKERS.items():
            role = F.when(turn.endswith(closer), role_name).otherwise(role)
            text = F.when(
                turn.endswith(closer), strip_markers(turn, opener, closer)
            ).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turn_pattern = (
        f"(?s)(?:\\A{BEGIN})?(.*?(?:{'|'.join(map(re.escape, _CLOSING_MARKERS))}))"
    )
    return F.transform(F.regexp_extract_all(formatted, F.lit(turn_pattern)), parse_turn)
