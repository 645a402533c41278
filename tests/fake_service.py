"""A fake web service that serves test responses without network access."""

import json
import sys

from pyspark import cloudpickle

from claimwright.sources.web import PageResponse, WebService

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeService(WebService):
    """Paginate in-memory records passed in place of each dataset's URL. Every first attempt times out."""

    def request(self, page: dict, attempt: int) -> PageResponse:
        records = self.urls[page["dataset"]][page["page_offset"] :][: page["page_size"]]
        return (
            PageResponse(None)
            if attempt == 1
            else PageResponse(200, json.dumps(records))
        )

    def wait(self, seconds: float) -> None:
        """Skip the delay, since the fake service needs no backoff."""
