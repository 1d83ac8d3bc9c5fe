"""Custom exceptions raised by jobs."""


class DemoyardError(Exception):
    """Base class for all demoyard exceptions."""


class InvalidSpec(DemoyardError, ValueError):
    """A name, format, folder spec or template is invalid."""


class MissingSchema(DemoyardError):
    """The target schema doesn't exist and creating it is not allowed."""


class KeyViolation(DemoyardError):
    """Rows violate a primary or foreign key constraint and were not published."""


class StatementFailed(DemoyardError):
    """A SQL statement failed, so subsequent batches were skipped."""


class RequiredJobFailed(DemoyardError):
    """A required job is missing or did not succeed."""


class StageFailed(DemoyardError):
    """A stage of a multi-stage job failed."""

    def __init__(self, stage: str, reason: object):
        super().__init__(f"stage '{stage}' failed: {reason}")
        self.stage = stage


class LateInput(DemoyardError):
    """Late-arriving rows belong to a finalized period and could not be counted."""
