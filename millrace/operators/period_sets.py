"""SQL expression builders for sets of zero-based periods stored in a single column.

Up to 63 periods fit in a bigint bitmask. Longer calendars use arrays, which support the same
operations but are slower.
"""

_LAST_BIT = 62


class BitSets:
    """Period sets stored as bigint bitmasks, where bit p is set if period p is in the set."""

    def only(self, period: str | int) -> str:
        """Return SQL for the set containing only `period`."""
        return f"shiftleft(1L, {period})"

    def collect(self, period: str, where: str = "TRUE") -> str:
        """Return SQL that aggregates the periods of a group's rows matching `where` into a set."""
        validated_bit = (
            f"IF({period} BETWEEN 0 AND {_LAST_BIT}, {self.only(period)}, "
            f"raise_error('periods must lie between 0 and {_LAST_BIT}'))"
        )
        return f"bit_or(IF({where}, {validated_bit}, 0L))"

    def common(self, left: str, right: str) -> str:
        """Return SQL for the intersection of two sets."""
        return f"({left} & {right})"

    def holds(self, periods: str, period: str) -> str:
        """Return SQL that tests whether a set contains `period`; false for negative periods."""
        return f"({period} >= 0 AND {periods} & {self.only(period)} != 0)"

    def holds_any(self, periods: str) -> str:
        return f"({periods} > 0)"

    def before(self, periods: str, period: str) -> str:
        """Return SQL for the subset of periods strictly before `period`."""
        return f"({periods} & ({self.only(period)} - 1))"

    def earliest(self, periods: str) -> str:
        """Return SQL for the first period in a set, or null if it is empty."""
        return f"IF({periods} > 0, bit_count({periods} ^ ({periods} - 1)) - 1, NULL)"

    def latest(self, periods: str) -> str:
        """Return SQL for the last period in a set, or null if it is empty."""
        return f"IF({periods} > 0, octet_length(bin({periods})) - 1, NULL)"


class ArraySets:
    """Period sets stored as arrays of distinct periods, with the same interface as `BitSets`."""

    def only(self, period: str | int) -> str:
        return f"array({period})"

    def collect(self, period: str, where: str = "TRUE") -> str:
        return f"sort_array(collect_set(IF({where}, {period}, NULL)))"

    def common(self, left: str, right: str) -> str:
        return f"array_intersect({left}, {right})"

    def holds(self, periods: str, period: str) -> str:
        return f"array_contains({periods}, {period})"

    def holds_any(self, periods: str) -> str:
        return f"(array_size({periods}) > 0)"

    def before(self, periods: str, period: str) -> str:
        return f"filter({periods}, member -> member < {period})"

    def earliest(self, periods: str) -> str:
        return f"array_min({periods})"

    def latest(self, periods: str) -> str:
        return f"array_max({periods})"


PeriodSets = BitSets | ArraySets
BITS, ARRAYS = BitSets(), ArraySets()


def choose_period_sets(last_period: int) -> PeriodSets:
    """Return the fastest set representation that supports periods 0 through `last_period`."""
    return BITS if last_period <= _LAST_BIT else ARRAYS
