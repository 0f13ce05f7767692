"""A chat template that delimits turns with tags and round-trips losslessly."""

import re
from collections.abc import Sequence

Turn = tuple[str, str]

OPEN = "<turn>"
SAYS = "<turn-text>"
CLOSE = "</turn>\n"
_TURN = re.compile(f"{OPEN}(.*?){SAYS}(.*?){CLOSE}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def render(turns: Sequence[Turn]) -> str:
    """Render turns as a string, escaping roles and texts so they cannot inject turn delimiters."""
    return "".join(
        f"{OPEN}{escape(role)}{SAYS}{escape(text)}{CLOSE}" for role, text in turns
    )


def parse(rendered: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


def escape(text: str) -> str:
    """Double each backslash, then insert one into anything that starts like a template tag."""
    return (
        text.replace("\\", "\\\\")
        .replace("<turn", "<\\turn")
        .replace("</turn", "<\\/turn")
    )


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)
