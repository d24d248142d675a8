"""Expected results for feed ingestion and schema inference."""

from collections import defaultdict
from functools import cached_property

from tests.support import rules
from tests.support.models.base import (
    COLUMNS,
    DatasetModel,
    most_frequent,
    group_by,
    drop_nulls,
)


class FeedQueriesMixin(DatasetModel):
    @cached_property
    def feed_files(self):
        files = group_by(
            self.table("feed_lines"), lambda row: (row.table_name, row.file_id)
        )
        return {
            file_key: dict(
                sorted(
                    (row.line_no, rules.split_line(row.line))
                    for row in lines
                    if row.line
                )
            )
            for file_key, lines in sorted(files.items())
        }

    @cached_property
    def feed_columns(self):
        """Map each (table, file_id, position, name) to its values, keyed by line number."""
        columns = {}
        for file_key, lines in self.feed_files.items():
            header = lines.get(1) or []
            for index, name in enumerate(header):
                raw_values = {
                    line_no: fields[index] if index < len(fields) else ""
                    for line_no, fields in lines.items()
                    if line_no != 1 and fields and len(fields) <= len(header)
                }
                values = {
                    line_no: (
                        None if raw_value in rules.MISSING_VALUE_TOKENS else raw_value
                    )
                    for line_no, raw_value in raw_values.items()
                }
                columns[*file_key, index + 1, name] = values
        return columns

    @cached_property
    def layouts(self):
        """Return the inferred schema per table and file as (upper-cased name, type) pairs."""
        schemas = defaultdict(lambda: defaultdict(list))
        for table, file_id, _, name, column_type in self.schema_detect_files():
            schemas[table][file_id].append((name.upper(), column_type))
        return schemas

    def pooled_columns(self):
        for column_key, columns in group_by(
            self.feed_columns, lambda column: (column[0], column[3].upper())
        ).items():
            values = [
                value
                for column in columns
                for value in self.feed_columns[column].values()
            ]
            yield column_key, len({column[1] for column in columns}), values

    def staged_feeds(self):
        """Yield each table's name, column types and raw staged rows grouped by file."""
        for table, schemas in self.layouts.items():
            types = [column_type for _, column_type in schemas[min(schemas)]]
            staged_files = [
                drop_nulls(
                    rules.to_staged_fields(fields, len(types))
                    for line_no, fields in lines.items()
                    if line_no != 1
                )
                for (table_name, _), lines in self.feed_files.items()
                if table_name == table
            ]
            yield table, types, staged_files

    def csv_scan_cells(self):
        for (table, file_id, position, name), values in self.feed_columns.items():
            yield from (
                (table, file_id, line_no, position, name, value)
                for line_no, value in values.items()
            )

    def schema_profile_columns(self):
        return [
            (*column, *rules.profile_column(values.values()))
            for column, values in self.feed_columns.items()
        ]

    def schema_detect_files(self):
        return [
            (*column, rules.column_type(values.values()))
            for column, values in self.feed_columns.items()
        ]

    def schema_detect_staging(self):
        rows = self.table("staging_events")
        for name in COLUMNS:
            values = [
                value
                for row in rows
                if (value := getattr(row, name)) not in rules.MISSING_VALUE_TOKENS
            ]
            n, n_json, *format_counts, _, n_number, n_integer = rules.profile_column(
                values
            )
            ratios = [
                count / n if n else None
                for count in (n_json, max(format_counts), n_number, n_integer)
            ]
            yield name, rules.column_type(values), n, *ratios

    def ddl_generate(self):
        for table, schemas in self.layouts.items():
            columns = ",\n".join(
                f'    "{name}" {column_type}'
                for name, column_type in schemas[min(schemas)]
            )
            ddl = (
                f"CREATE TABLE IF NOT EXISTS STAGING_DB.PUBLIC.{table} (\n{columns}\n)"
            )
            yield table, min(schemas), len(schemas[min(schemas)]), ddl

    def schema_drift_report(self):
        def index_by_name(columns):
            return {
                name: (position, dtype)
                for position, (name, dtype) in reversed(list(enumerate(columns, 1)))
            }

        for table, schemas in self.layouts.items():
            baseline = index_by_name(schemas[min(schemas)])
            for file_id, columns in schemas.items():
                current = index_by_name(columns)
                for name in baseline | current:
                    old, new = baseline.get(name, (None, None)), current.get(
                        name, (None, None)
                    )
                    changes = {
                        "added": name not in baseline,
                        "missing": name not in current,
                    }
                    if not any(changes.values()):
                        changes = {
                            "moved": old[0] != new[0],
                            "retyped": old[1] != new[1],
                        }
                    yield from (
                        (table, file_id, name, change, *old, *new)
                        for change in filter(changes.get, changes)
                    )

    def schema_misfit_values(self):
        for table, types, files in self.staged_feeds():
            for index, dtype in enumerate(types):
                values_by_file = [
                    drop_nulls(row[index] for row in rows) for rows in files
                ]
                cast_failures = [
                    [
                        value
                        for value in values
                        if rules.CONVERTERS[dtype](value) is None
                    ]
                    for values in values_by_file
                ]
                if dtype != "VARCHAR":
                    counts = (
                        sum(map(len, values_by_file)),
                        sum(map(len, cast_failures)),
                        sum(map(bool, cast_failures)),
                    )
                    yield (
                        table,
                        index + 1,
                        dtype,
                        *counts,
                        most_frequent(
                            value for values in cast_failures for value in values
                        ),
                    )

    def etl_load_any_layout(self):
        for table, types, files in self.staged_feeds():
            has_key, rows_by_key = types[0] == "INTEGER", {}
            for rows in files:
                if has_key and any(rules.is_bad_id(row[0]) for row in rows):
                    continue
                for row in rows:
                    values = [
                        rules.CONVERTERS[dtype](raw_value)
                        for dtype, raw_value in zip(types, row, strict=True)
                    ]
                    rows_by_key[
                        values[0] if has_key and values[0] is not None else object()
                    ] = values
            for index, dtype in enumerate(types):
                non_null_values = drop_nulls(
                    values[index] for values in rows_by_key.values()
                )
                yield (
                    table,
                    index + 1,
                    dtype,
                    len(rows_by_key),
                    len(non_null_values),
                    None if dtype == "VARIANT" else len(set(non_null_values)),
                )

    def etl_evolve_tables(self):
        for table, columns in group_by(
            self.stream_schema_detect(), lambda row: row[0]
        ).items():
            types, rows_by_key = {row[1]: row[-1] for row in columns}, defaultdict(dict)
            key_column = columns[0][1] if columns[0][-1] == "INTEGER" else None
            for raw_row in self.named_texts(table):
                values = {
                    name: rules.CONVERTERS[types[name]](raw_value)
                    for name, raw_value in raw_row.items()
                }
                key = values.get(key_column)
                rows_by_key[object() if key is None else key] |= values
            for position, (name, dtype) in enumerate(types.items(), 1):
                non_null_values = drop_nulls(
                    values.get(name) for values in rows_by_key.values()
                )
                n_distinct = None if dtype == "VARIANT" else len(set(non_null_values))
                yield table, position, name, dtype, len(rows_by_key), len(
                    non_null_values
                ), n_distinct

    def named_texts(self, table):
        """Yield a table's staged rows as dicts keyed by each file's upper-cased header names."""
        for (table_name, _), lines in self.feed_files.items():
            names = [name.upper() for name in lines.get(1) or [] if table_name == table]
            for line_no, fields in lines.items():
                if line_no != 1 and (
                    raw_values := rules.to_staged_fields(fields, len(names))
                ):
                    yield dict(reversed(list(zip(names, raw_values, strict=True))))

    def stream_schema_detect(self):
        return [
            (*column_key, n_files, len(drop_nulls(values)), rules.column_type(values))
            for column_key, n_files, values in self.pooled_columns()
        ]
