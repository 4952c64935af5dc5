"""Declarative chat templates that define the allowed role order and the markers around each turn."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

# Sink state entered after a turn that the template does not allow.
REJECTED = "rejected"


class RoleMarkers(NamedTuple):
    """A role's opening and closing markers, and whether its text and closing marker are training targets."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, with the markers for each role.

    `transitions` maps each state to its allowed roles and their next states. The first entry is the initial state.
    A role without markers is formatted as `named[0]`, its name, `named[1]`, its text and `named[2]`.

    Text is escaped by inserting a backslash after every backslash and after the first character of every control
    string. This prevents text from injecting a turn and lets `read` recover the original exactly.
    """

    begin: str
    roles: Mapping[str, RoleMarkers]
    named: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]

    def __post_init__(self) -> None:
        controls = self.controls()
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string has at least two characters and no backslash."
            )
        for left, right in product(controls, repeat=2):
            if (
                left != right
                and left in right
                or any(right.startswith(left[i:]) for i in range(1, len(left)))
            ):
                raise ValueError(f"The control strings {left} and {right} can overlap.")
        openings = [
            self.named[0],
            *(markers.opening for markers in self.roles.values()),
        ]
        closings = [*self.named, *(markers.closing for markers in self.roles.values())]
        if len(set(openings)) < len(openings) or not all(closings):
            raise ValueError(
                "Each role needs an opening of its own, which may be empty, and a closing."
            )
        if not {
            state for edges in self.transitions.values() for state in edges.values()
        } <= set(self.transitions):
            raise ValueError(
                "Every state that is entered needs transitions, if only empty ones."
            )

    def controls(self) -> list[str]:
        """Return the distinct, non-empty control strings in sorted order."""
        role_markers = (
            text
            for markers in self.roles.values()
            for text in (markers.opening, markers.closing)
        )
        return sorted({self.begin, *self.named, *role_markers} - {""})

    def states(self) -> list[str]:
        """Return the state names in index order."""
        return [*self.transitions, REJECTED]

    def table(self) -> list[list[int]]:
        """Return the transition table of next-state indices by state and role. Roles start at 1; 0 is any other role."""
        states = self.states()
        edges_by_state = [self.transitions.get(state, {}) for state in states]
        return [
            [states.index(edges.get(role, REJECTED)) for role in (None, *self.roles)]
            for edges in edges_by_state
        ]

    def escaped_characters(self) -> str:
        """Return a regex matching the characters that are escaped with a trailing backslash."""
        return "|".join(
            [
                r"\\",
                *(
                    f"{re.escape(text[0])}(?={re.escape(text[1:])})"
                    for text in self.controls()
                ),
            ]
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Remove escape backslashes to restore the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding the role and unescaped text of each turn."""
        position = len(self.begin) if formatted.startswith(self.begin) else 0
        roles_by_opening_length = sorted(
            self.roles.items(), key=lambda item: -len(item[1].opening)
        )

        def read_between(opening: str, closing: str) -> str:
            nonlocal position
            start = position + len(opening)
            position = formatted.index(closing, start) + len(closing)
            return self.unescape(formatted[start : position - len(closing)])

        while position < len(formatted):
            if formatted.startswith(self.named[0], position):
                yield read_between(*self.named[:2]), read_between("", self.named[2])
                continue
            for role, markers in roles_by_opening_length:
                if formatted.startswith(markers.opening, position):
                    yield role, read_between(markers.opening, markers.closing)
                    break
            else:
                raise ValueError(f"No turn starts at character {position}.")


# An optional system prompt followed by alternating user and assistant turns.
INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleMarkers("[SYSTEM]", "[/SYSTEM]"),
        "user": RoleMarkers("[INST]", "[/INST]"),
        "assistant": RoleMarkers("", "</s>", learn_text=True),
    },
    named=("[ROLE]", "[SAYS]", "[/ROLE]"),
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)
