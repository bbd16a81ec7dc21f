"""Model fits as coroutines that yield aggregation requests, so that several fits can share one pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Generator, Hashable, Mapping
from operator import add
from typing import Any, NamedTuple

FitCoroutine = Generator[Any, Any, Any]


class AggregationRequest(NamedTuple):
    """`ask` aggregates a batch of rows into plain data of bounded size, and `merge` combines two partial aggregates."""

    ask: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any] = add


def run_fit(fit: FitCoroutine, handle_request: Callable[[Any], Any]) -> Any:
    """Run a fit to completion, passing each request to `handle_request`, and return its result."""
    response = None
    while True:
        try:
            request = fit.send(response)
        except StopIteration as stop:
            return stop.value
        response = handle_request(request)


def combine_fits(fits: Mapping[Hashable, FitCoroutine]) -> FitCoroutine:
    """Combine fits into one whose requests and results are keyed by name. A missing response is sent as None."""
    results, responses = {}, {}
    while True:
        requests = {}
        for name, fit in fits.items():
            if name not in results:
                try:
                    requests[name] = fit.send(responses.get(name))
                except StopIteration as stop:
                    results[name] = stop.value
        if not requests:
            return results
        responses = yield requests
