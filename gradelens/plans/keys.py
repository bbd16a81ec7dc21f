"""Group keys that carry a bound on their number of groups, so that plans need no job to measure it."""

from __future__ import annotations

from collections.abc import Sequence

_MAX_LOW_CARDINALITY_GROUPS = 256


class BoundedKeys(tuple[str, ...]):
    """Keys that are never null and form at most `n_groups` groups. They may stand wherever `by` does.

    With `none_hot`, every group is known to fit in a task.
    """

    n_groups: int
    none_hot: bool

    def __new__(
        cls, by: Sequence[str], n_groups: int, none_hot: bool = False
    ) -> BoundedKeys:
        keys = super().__new__(cls, by)
        keys.n_groups, keys.none_hot = n_groups, none_hot
        return keys


class _LowCardinalityKeys(BoundedKeys):
    """Their bound is small and follows from the settings, not from the data."""


def extend_group_keys(by: Sequence[str], key: str, most: int | None) -> Sequence[str]:
    """`by` and one more key, which is never null and has at most `most` values in a group, if that is known."""
    if most is None or (by and not isinstance(by, BoundedKeys)):
        return [*by, key]
    n_groups = most * (by.n_groups if by else 1)
    kind = (
        _LowCardinalityKeys
        if is_low_cardinality(by) and n_groups <= _MAX_LOW_CARDINALITY_GROUPS
        else BoundedKeys
    )
    return kind([*by, key], n_groups, has_no_hot_groups(by))


def has_no_hot_groups(by: Sequence[str]) -> bool:
    """Whether it is known that no group is hot."""
    return isinstance(by, BoundedKeys) and by.none_hot


def is_low_cardinality(by: Sequence[str]) -> bool:
    """Whether a table with a few rows per group is small at any size of the data, as it is without groups."""
    return not by or isinstance(by, _LowCardinalityKeys)
