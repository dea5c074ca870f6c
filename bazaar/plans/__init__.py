"""Jobs over a folder of the shop's tables: each is ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from ..streaming import jobs as streaming_jobs
from . import accounts, audit, cart, daily, orders, reviews, search, wishes

MODULES = (reviews, search, cart, orders, wishes, accounts, audit, daily, streaming_jobs)


def job_names() -> list[str]:
    """Names of the public jobs: functions of (spark, root) defined in the job modules."""
    names = []
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ \
                    and name.islower() and fn.__code__.co_varnames[:2] == ("spark", "root"):
                names.append(name)
    return sorted(names)


def find_job(name: str):
    if name in job_names():
        for module in MODULES:
            if hasattr(module, name):
                return getattr(module, name)
    raise KeyError(f"unknown job {name!r}; known: {', '.join(job_names())}")
