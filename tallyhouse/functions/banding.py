"""Bucketing of measures into labelled bands."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tallyhouse.functions.expressions import case_when


@dataclass(frozen=True)
class Bands:
    """Ordered bands. `steps` maps a comparison such as '< 25' to its label; the first match wins."""

    steps: Mapping[str, str]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        """All labels, in band order."""
        return [*self.steps.values(), self.otherwise]

    def label(self, value: str) -> str:
        """Return SQL for the label of the band containing `value`."""
        return case_when(
            {
                f"{value} {comparison}": label
                for comparison, label in self.steps.items()
            },
            self.otherwise,
        )

    def number(self, value: str) -> str:
        """Return SQL for the 1-based index of the band containing `value`, for use as a sort key."""
        branches = {
            f"{value} {comparison}": index
            for index, comparison in enumerate(self.steps, start=1)
        }
        return case_when(branches, len(self.labels))
