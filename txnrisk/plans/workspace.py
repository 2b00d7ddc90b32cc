"""Storage paths for job outputs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Workspace:
    """A root directory on shared storage where jobs write their outputs and read those of upstream jobs."""

    root: str

    @property
    def transactions(self) -> str:
        return f"{self.root}/tables/transactions"

    @property
    def rejected_records(self) -> str:
        return f"{self.root}/tables/rejected_records"

    @property
    def features(self) -> str:
        return f"{self.root}/tables/features"

    @property
    def scores(self) -> str:
        return f"{self.root}/tables/scores"

    @property
    def bundles(self) -> str:
        return f"{self.root}/bundles"

    def candidates(self, model_name: str) -> str:
        """Return the registry path for a model's candidate bundles that are pending approval."""
        return f"{self.root}/candidates/{model_name}"

    @property
    def alert_explanations(self) -> str:
        return f"{self.root}/tables/alert_explanations"

    @property
    def shadow_decisions(self) -> str:
        return f"{self.root}/tables/shadow_decisions"

    @property
    def live(self) -> str:
        return f"{self.root}/live"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"
