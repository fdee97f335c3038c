"""Exception types raised by warehouse operations."""


class WarehouseError(Exception):
    """Base class of the errors raised by this package."""


class AlreadyLoadedError(WarehouseError):
    """Raised when a load is rejected because the day is already loaded into the table."""


class ValidationFailed(WarehouseError):
    """Raised when rows violate a constraint of the target table."""


class WarehouseLockedError(WarehouseError):
    """Raised when another run holds the warehouse's writer lease."""


class RunFailedError(WarehouseError):
    """Raised when tables in a run fail to load; their downstream tables are skipped."""

    def __init__(self, failures: dict[str, BaseException], blocked: list[str]):
        self.failures = failures
        self.blocked = blocked
        causes = "; ".join(
            f"{table} failed with {type(error).__name__}: {error}"
            for table, error in failures.items()
        )
        super().__init__(f"{causes} (not started: {', '.join(blocked) or 'none'})")
