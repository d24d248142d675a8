"""Expected results for the view tool. Filters not listed in FILTERS are treated as invalid."""

from collections import namedtuple

from tests.support import rules
from tests.support.models.base import DatasetModel

View = namedtuple("View", "source filter_text flatten created_at request_id")

# Maps each valid filter to (requires a flattened source, predicate on a flattened event).
FILTERS = {
    "id > 0": (False, lambda event: (event.id or 0) > 0),
    "country <> 'US'": (False, lambda event: event.country not in ("US", None)),
    "event_metadata:user_id::INT >= 2": (
        False,
        lambda event: (event.user_id or 0) >= 2,
    ),
    "1.5 < event_metadata:amount": (False, lambda event: (event.amount or 0) > 1.5),
    "amount > 2": (True, lambda event: (event.amount or 0) > 2),
}

PARENT_TABLE = "PARENT_EVENTS"


def get_view_lineage(views, name):
    """Return `name` followed by its upstream sources, ending at a table or a missing view."""
    return (
        [name, *get_view_lineage(views, views[name].source)]
        if name in views
        else [name]
    )


class ViewRequestQueriesMixin(DatasetModel):
    def view_rows(self, views, view):
        """Return the flattened events a view selects, or None if it cannot be queried."""
        source_view = views.get(view.source)
        if view.filter_text not in FILTERS or not (
            source_view or view.source == PARENT_TABLE
        ):
            return None
        rows = self.view_rows(views, source_view) if source_view else self.flat_parent
        needs_flattened, predicate = FILTERS[view.filter_text]
        if rows is None or (
            needs_flattened and not (source_view and source_view.flatten)
        ):
            return None
        return list(filter(predicate, rows))

    def after_requests(self):
        views, outcomes = {}, []
        for request in sorted(self.table("view_requests")):
            name = request.view_name.upper()
            source = (request.source_table or PARENT_TABLE).upper()
            creation_info = request.requested_at, request.request_id
            view = View(
                source, request.filter_text, request.flatten_json, *creation_info
            )
            rows = None
            is_valid_name = rules.full_match(r"[A-Z_]\w*", name) and name not in (
                PARENT_TABLE,
                *get_view_lineage(views, source),
            )
            if request.command == "drop":
                views.pop(name, None)
            elif request.command == "create" and is_valid_name:
                rows = self.view_rows(views, view)
            if rows is None:
                outcomes.append(
                    (request.request_id, name, request.command == "drop", None)
                )
            else:
                views[name] = view
                outcomes.append((request.request_id, name, True, len(rows)))
        return views, outcomes

    def view_tool_requests(self):
        return self.after_requests()[1]

    def view_list(self):
        views, _ = self.after_requests()
        newest_first = enumerate(
            sorted(views, key=lambda name: views[name][-2:], reverse=True), 1
        )
        return [
            (name, True, views[name].created_at, position)
            for position, name in newest_first
        ]

    def view_stack_health(self):
        views, _ = self.after_requests()
        for name, view in views.items():
            lineage = get_view_lineage(views, view.source)
            rows = self.view_rows(views, view)
            depth = len(lineage) if lineage[-1] == PARENT_TABLE else None
            yield name, view.source, depth, -1 if rows is None else len(rows)
