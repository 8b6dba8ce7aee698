"""A page path: the ordered sequence of pages that visitors are expected to follow."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

_CANONICAL_INTEGER_PATTERN = re.compile(r"0|-?[1-9][0-9]{0,18}")
_BIGINT_RANGE = range(-(2**63), 2**63)


@dataclass(frozen=True)
class PagePath:
    """The page ids of a path. ``None`` represents an entry that is not a valid page id."""

    pages: tuple[int | None, ...]

    @classmethod
    def parse(cls, text: str) -> PagePath:
        """Parse a comma-separated list such as ``1,2,3``.

        An entry is a valid page id only in canonical decimal form, so ``01`` and `` 2``
        match no page and break the path at that position.
        """
        return cls(
            tuple(_parse_page_id(entry) for entry in text.rstrip(",").split(","))
        )

    @property
    def flows(self) -> list[tuple[int, int]]:
        """The distinct pairs of consecutive pages."""
        return list(
            dict.fromkeys(pair for pair in pairwise(self.pages) if None not in pair)
        )

    @property
    def next_pages(self) -> dict[int, list[int]]:
        """A mapping from each flow's source page to the pages that directly follow it."""
        successors: dict[int, list[int]] = {}
        for page, next_page in self.flows:
            successors.setdefault(page, []).append(next_page)
        return successors


def _parse_page_id(entry: str) -> int | None:
    return (
        int(entry)
        if _CANONICAL_INTEGER_PATTERN.fullmatch(entry) and int(entry) in _BIGINT_RANGE
        else None
    )


# The shop's pages from the home page to the completed payment.
CHECKOUT_PATH = PagePath.parse("1,2,3,4,5,6,7")
HOME_PAGE = CHECKOUT_PATH.pages[0]
PAYMENT_PAGE = CHECKOUT_PATH.pages[-1]
