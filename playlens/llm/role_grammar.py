"""The order of roles in a conversation, as a table-driven LR grammar.

A conversation is empty, or an optional system message and then pairs of a user's and an assistant's
message::

    talk  -> (nothing) | pairs
    pairs -> s u a | u a | pairs u a

The stack never grows beyond one open pair, so its top state stands for the whole stack.
"""

from __future__ import annotations

#: State after shifting a role's initial.  State 0 is the bottom.
SHIFT = {(0, "s"): 1, (1, "u"): 2, (2, "a"): 3, (0, "u"): 4, (4, "a"): 5, (6, "u"): 7, (7, "a"): 8}
#: States that complete a rule, and how many symbols it takes off the stack.
REDUCE = {3: 3, 5: 2, 8: 3}
#: State after ``pairs`` on top of the bottom.
PAIRS = 6
#: States in which the conversation may end.
COMPLETE = frozenset({0, PAIRS})

_STACKS = {0: (0,), 1: (0, 1), 2: (0, 1, 2), 4: (0, 4), 6: (0, 6), 7: (0, 6, 7)}


def shift(top: int, role: str) -> int | None:
    """The stack's top after a message of ``role`` (its initial), rules applied; None if not allowed."""
    state = SHIFT.get((top, role))
    if state in REDUCE:
        stack = (*_STACKS[top], state)[:-REDUCE[state]]
        return PAIRS if stack == (0,) else None
    return state


#: Every allowed step: top of the stack and initial to the new top.
STEPS = {(top, role): after for top in _STACKS for role in "sua" if (after := shift(top, role)) is not None}
