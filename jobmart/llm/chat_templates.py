"""Chat templates, including the default template used by the built-in query."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A format for serialising turns to a string. The formatter relies on ``render`` and never inspects the markers.

    ``controls`` are the template's control tokens, each several characters long. A token inside a role or text is
    escaped with a backslash after its first character. Literal backslashes are doubled, so escaping is reversible.
    ``parse`` is the inverse of ``render``, and is needed only to read formatted text back.
    """

    render: Callable[[Sequence[Turn]], str]
    controls: tuple[str, ...] = ()
    parse: Callable[[str], list[Turn]] | None = None

    def escape(self, text: str) -> str:
        """Escape control tokens and backslashes in ``text``."""
        token_start_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return re.sub(
            "|".join([r"\\", *token_start_patterns]),
            lambda match: f"{match[0]}\\",
            text,
        )

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return re.sub(r"\\(.)", lambda match: match[1], text, flags=re.DOTALL)


# Opening and closing markers for the standard roles. Any other role name is written between [ROLE] and [/ROLE].
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}
_CONTROL_TOKENS = (
    "<s>",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
)
_CONTROL_TOKEN_RE = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")


def _render(turns: Sequence[Turn]) -> str:
    segments = ["<s>"]
    for role, text in turns:
        opening, closing = _ROLE_MARKERS.get(role) or (
            f"[ROLE]{role}[/ROLE]",
            "[/TURN]",
        )
        segments += (opening, text, closing)
    return "".join(segments)


def _parse(formatted: str) -> list[Turn]:
    segments = _CONTROL_TOKEN_RE.split(formatted)
    return [
        Turn(_ROLE_BY_OPENING_MARKER.get(marker, before), after)
        for before, marker, after in zip(segments[::2], segments[1::2], segments[2::2])
        if marker in _ROLE_BY_OPENING_MARKER or marker == "[/ROLE]"
    ]


INSTRUCTION_TEMPLATE = ChatTemplate(_render, _CONTROL_TOKENS, _parse)
