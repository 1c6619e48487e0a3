"""Render and parse conversations, escaping content as needed to round-trip through this grammar.

    conversation := turn*
    turn         := opening(role) content closing(role)
                  | other_opening content other_middle content other_closing
    content      := any text without a marker, where &#N; is the reserved character N

The second turn form includes the role name, for roles without dedicated markers. The reserved
characters are ``&`` and the first character of each marker.
"""

import itertools
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

DEFAULT_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[END]")


class ParsedTurn(NamedTuple):
    """A parsed turn, with the offsets of its escaped content in the formatted text."""

    role: str
    text: str
    start: int
    stop: int


class ChatTemplate:
    """The markers that delimit each role's turns. No marker may be a substring of another."""

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = DEFAULT_MARKERS,
        other_role_markers: tuple[str, str, str] = OTHER_ROLE_MARKERS,
    ):
        self._markers = dict(markers)
        self._other_role = other_role_markers
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        all_markers = sorted({*itertools.chain(*markers.values()), *other_role_markers})
        if any(
            marker in other for marker, other in itertools.permutations(all_markers, 2)
        ):
            raise ValueError("No control string may be empty or part of another")
        if len({*self._roles, other_role_markers[0]}) <= len(markers):
            raise ValueError("Each role needs an opening marker of its own")

        reserved = sorted({"&", *(marker[0] for marker in all_markers)})
        self._characters = {f"&#{ord(character)};": character for character in reserved}
        self._control = re.compile(_build_alternation_regex(all_markers))
        self._escaped = re.compile(_build_alternation_regex(self._characters))
        # Escape levels, in order: none, the first character of each conflict, all reserved characters.
        conflict_pattern = (
            f"(?s)(?={_build_alternation_regex([*all_markers, *self._characters])})."
        )
        self._escapes = [
            None,
            re.compile(conflict_pattern),
            re.compile(_build_alternation_regex(reserved)),
        ]

    def round_trip(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[ParsedTurn]]:
        """Return the rendered text and parsed turns, escaping only turns that fail to round-trip."""
        rendered = [None] * len(turns)
        pending_indices = range(len(turns))
        for escape_pattern in self._escapes:
            for i in pending_indices:
                rendered[i] = self._render(*turns[i], escape_pattern)
            text = "".join(rendered)
            if (parsed := self._recovered(text, turns)) is not None:
                return text, parsed
            pending_indices = [
                i
                for i in pending_indices
                if not self._recovered(rendered[i], [turns[i]])
            ]
        raise ValueError("The template's control strings collide with its own escapes")

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse formatted text from left to right, raising ``ValueError`` if it is malformed."""
        marker_matches, turns, offset = self._control.finditer(text), [], 0

        def read_until(closing: str) -> tuple[str, int, int]:
            nonlocal offset
            match = next(marker_matches, None)
            if match is None or match[0] != closing:
                raise ValueError(
                    f"Expected {closing!r} as the next marker after {offset}"
                )
            start, offset = offset, match.end()
            return self.unescape(text[start : match.start()]), start, match.start()

        while offset < len(text):
            opening = next(marker_matches, None)
            if opening is None or opening.start() != offset:
                raise ValueError(f"Text outside any turn at {offset}")
            offset = opening.end()
            if opening[0] in self._roles:
                role = self._roles[opening[0]]
                closing = self._markers[role][1]
            elif opening[0] == self._other_role[0]:
                role, closing = read_until(self._other_role[1])[0], self._other_role[2]
            else:
                raise ValueError(f"{opening[0]!r} cannot start a turn")
            turns.append(ParsedTurn(role, *read_until(closing)))
        return turns

    def unescape(self, content: str) -> str:
        """Replace escape sequences with the reserved characters they encode."""
        return self._escaped.sub(lambda match: self._characters[match[0]], content)

    def _render(self, role: str, text: str, pattern: re.Pattern | None) -> str:
        def escape(content: str) -> str:
            return (
                pattern.sub(lambda match: f"&#{ord(match[0])};", content)
                if pattern
                else content
            )

        if role in self._markers:
            return escape(text).join(self._markers[role])
        opening, middle, closing = self._other_role
        return f"{opening}{escape(role)}{middle}{escape(text)}{closing}"

    def _recovered(
        self, text: str, expected_turns: Sequence[tuple[str, str]]
    ) -> list[ParsedTurn] | None:
        """Return the parsed turns if ``text`` parses to ``expected_turns``, otherwise ``None``."""
        try:
            parsed = self.parse(text)
        except ValueError:
            return None
        return parsed if [turn[:2] for turn in parsed] == list(expected_turns) else None


def _build_alternation_regex(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))
