"""Application errors raised by jobs, as opposed to Spark or cluster failures."""


class JobError(Exception):
    """Base class for job failures that the user can act on."""


class OutputExistsError(JobError):
    """The output directory already exists and overwriting is disabled."""


class InvalidInputError(JobError):
    """The input failed one of the job's validation rules."""


class ConcurrentWriteError(JobError):
    """A concurrent run committed to the same output directory."""
