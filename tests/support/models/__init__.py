"""In-memory reference implementations of the queries, processing one row and file at a time."""

from tests.support.models.feeds import FeedQueriesMixin
from tests.support.models.quality import QualityQueriesMixin
from tests.support.models.view_requests import ViewRequestQueriesMixin
from tests.support.models.views import ViewQueriesMixin


class ReferenceModel(
    QualityQueriesMixin, FeedQueriesMixin, ViewQueriesMixin, ViewRequestQueriesMixin
):
    """Reference model in which each method named after a query returns its expected rows."""
