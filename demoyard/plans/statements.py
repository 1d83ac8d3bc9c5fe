"""Execution of a single SQL statement, including syntax that demos use and Spark doesn't support.

Spark does the parsing. The extra syntax is only detected by regex, after stripping comments and
masking literals and quoted identifiers so that their contents are never mistaken for SQL.
"""

import hashlib
import re
import uuid
from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from demoyard.errors import InvalidSpec
from demoyard.operators.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
    require_no_violations,
)
from demoyard.sources.filesystem import escape_glob
from demoyard.sources.folders import reader_options
from demoyard.sources.schemas import quote_literal
from demoyard.sources.scratch import force_evaluation

_FLAGS = re.IGNORECASE | re.DOTALL | re.VERBOSE
_NAME_PATTERN = r"(?:`\d+`|\w+)"
_TABLE_PATTERN = rf"(?P<schema>(?:{_NAME_PATTERN}\.)*)(?P<table>{_NAME_PATTERN})"

_QUOTED_OR_COMMENT = re.compile(
    r"""( \br'[^']*' | \br"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | (?:`[^`]*`)+ )
        | --[^\n]* | /\*(?!\+) (?:/\*.*?\*/|.)*? \*/""",
    _FLAGS,
)
_READ_FILES = re.compile(r"\bread_files \s* \( ([^()]*) \)", _FLAGS)
_CREATE_VIEW = re.compile(
    rf"""CREATE \s+ (?:OR\s+REPLACE\s+)? (?P<temporary>(?:GLOBAL\s+)?TEMP\w*\s+)? VIEW \s+
         (?:IF\s+NOT\s+EXISTS\s+)? {_TABLE_PATTERN}""",
    _FLAGS,
)
_CREATE_TABLE = re.compile(
    rf"""CREATE \s+ (?P<replace>OR\s+REPLACE\s+)? TABLE \s+ (?P<if_absent>IF\s+NOT\s+EXISTS\s+)?
         {_TABLE_PATTERN} (?P<definition>.*)""",
    _FLAGS,
)
_SET_TAGS = re.compile(r"\A(ALTER \s+ TABLE \s+ \S+ \s+ SET \s+) TAGS\b", _FLAGS)
_KEY_CONSTRAINT = re.compile(
    rf"""(?:\bCONSTRAINT \s+ {_NAME_PATTERN} \s+)?
         (?: \bPRIMARY \s+ KEY\b (?:\s* \( (?P<primary>[^()]*) \))?
           | (?:\bFOREIGN \s+ KEY \s* (?:\( (?P<foreign>[^()]*) \) \s*)?)? \bREFERENCES \s+
             (?P<parent>{_NAME_PATTERN}(?:\.{_NAME_PATTERN})*) (?:\s* \( (?P<referred>[^()]*) \))? )
         (?:\s+ (?:NOT\s+ENFORCED|DEFERRABLE|INITIALLY\s+DEFERRED|NORELY|RELY|MATCH\s+FULL
                   |ON\s+\w+\s+NO\s+ACTION)\b)*""",
    _FLAGS,
)
_ADD_KEY_CONSTRAINT = re.compile(
    rf"ALTER \s+ TABLE \s+ {_TABLE_PATTERN} \s+ ADD \s+ {_KEY_CONSTRAINT.pattern} \Z",
    _FLAGS,
)


def run_statement(spark: SparkSession, statement: str) -> None:
    """Run one statement to completion.

    `read_files(folder, format => ..., option => ...)` is a folder scan, and `SET TAGS` sets table
    properties. `CREATE [OR REPLACE] TABLE` works in any catalog, even with both a column list and a
    query. Primary and foreign keys, declared at creation or added later, are validated against the
    data and stored as table properties.
    """
    with ExitStack() as cleanup:
        _MaskedStatement(spark, statement, cleanup).run()


class _MaskedStatement:
    """A statement whose `text` has numbered placeholders for literals and quoted identifiers."""

    def __init__(self, spark: SparkSession, text: str, cleanup: ExitStack):
        self.spark = spark
        self.cleanup = cleanup
        self.quoted = []
        self.text = (
            _QUOTED_OR_COMMENT.sub(self._put_aside, text).strip().rstrip("; \t\r\n")
        )

    def run(self) -> None:
        text = _SET_TAGS.sub(
            r"\1TBLPROPERTIES", _READ_FILES.sub(self._folder_scan, self.text)
        )
        if create_match := _CREATE_TABLE.match(text):
            self._create_table(create_match)
        elif constraint := _ADD_KEY_CONSTRAINT.match(text):
            self._add_key(
                constraint, constraint["schema"] + constraint["table"], constraint
            )
        elif (result := self._sql(text)).columns:
            force_evaluation(result)

    def _put_aside(self, match: re.Match) -> str:
        return self._stand_in(match[1]) if match[1] else " "

    def _stand_in(self, quoted: str) -> str:
        self.quoted.append(quoted)
        quote = "`" if quoted.endswith("`") else "'"
        return f"{quote}{len(self.quoted) - 1}{quote}"

    def _spelled(self, text: str) -> str:
        return re.sub(r"['`](\d+)['`]", lambda match: self.quoted[int(match[1])], text)

    def _sql(self, text: str) -> DataFrame:
        return self.spark.sql(self._spelled(text))

    def _folder_scan(self, call: re.Match) -> str:
        """Register the files as a temp view (a table for persistent views) and return its name."""
        arguments = re.sub(r"(\w+)\s*=>([^,]*)", r"\2 AS \1", call[1])
        (_, folder), *named_args = (
            self._sql(f"SELECT {arguments}").first().asDict().items()
        )
        user_options = {name.lower(): str(value) for name, value in named_args}
        if "format" not in user_options:
            raise InvalidSpec(f"read_files needs a format: {self._spelled(call[0])}")
        file_format = user_options.pop("format")
        schema = user_options.pop("schema", None)
        options = reader_options(file_format) | user_options
        df = self.spark.read.load(escape_glob(folder), file_format, schema, **options)

        view_match = _CREATE_VIEW.match(self.text)
        if view_match and not view_match["temporary"]:
            digest = hashlib.sha256(self._spelled(call[1]).encode()).hexdigest()[:16]
            name = f"{view_match['schema']}files_{digest}"
            if not self.spark.catalog.tableExists(table := self._spelled(name)):
                self.spark.catalog.createTable(
                    table, folder, file_format, df.schema, **options
                )
            return name
        df.createTempView(name := f"files_{uuid.uuid4().hex}")
        if not view_match:
            self.cleanup.callback(self.spark.catalog.dropTempView, name)
        return name

    def _create_table(self, create_match: re.Match) -> None:
        """Build a staging table first: the query may read the old table, which must survive a failure."""
        name = create_match["schema"] + create_match["table"]
        definition = create_match["definition"]
        elements, rest = _split_column_list(definition)
        columns, constraints = _parse_columns_and_keys(elements)
        clauses, *query = (
            re.split(r"(?i)\bAS\b", rest, maxsplit=1) if elements else [rest]
        )
        if not constraints and not query and self._catalog_runs(create_match[0]):
            return
        if create_match["if_absent"] and self.spark.catalog.tableExists(
            self._spelled(name)
        ):
            return

        staging_table = f"{create_match['schema']}draft_{uuid.uuid4().hex}"
        columns_ddl = f"({', '.join(columns)})" if columns else ""
        self._sql(f"CREATE TABLE {staging_table} {columns_ddl} {clauses}")
        self.cleanup.callback(self._sql, f"DROP TABLE IF EXISTS {staging_table}")
        if query:
            self._sql(f"INSERT INTO {staging_table} {query[0]}")
        for column, constraint in sorted(
            constraints, key=lambda pair: bool(pair[1]["parent"])
        ):
            self._add_key(create_match, staging_table, constraint, column)
        if create_match["replace"]:
            self._sql(f"DROP TABLE IF EXISTS {name}")
        self._sql(f"ALTER TABLE {staging_table} RENAME TO {create_match['table']}")

    def _catalog_runs(self, text: str) -> bool:
        try:
            self._sql(text)
        except AnalysisException as error:
            if error.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION":
                raise
            return False
        return True

    def _add_key(
        self, target: re.Match, table: str, constraint: re.Match, column: str = ""
    ) -> None:
        """Validate and record a key constraint on `table`, which is `target` or its staging table."""
        columns = self._names(constraint["primary"] or constraint["foreign"] or column)
        label = ",".join(columns)
        df = self._sql(f"TABLE {table}")
        if parent := constraint["parent"]:
            parent = parent if "." in parent else target["schema"] + parent
            parent_name = self._spelled(parent).replace("`", "")
            target_name = self._spelled(target["schema"] + target["table"]).replace(
                "`", ""
            )
            parent = table if parent_name.lower() == target_name.lower() else parent
            parent_key = (
                self._names(constraint["referred"])
                if constraint["referred"]
                else self._key_of(parent)
            )
            parent_df = self._sql(f"TABLE {parent}")
            violations = find_foreign_key_violations(
                f"fk_{label}", df, columns, parent_df, parent_key
            )
            table_property = (
                f"foreign_key.{label}",
                f"{parent_name}.{','.join(parent_key)}",
            )
        else:
            violations = find_primary_key_violations(f"pk_{label}", df, columns)
            table_property = "primary_key", label
        require_no_violations(self._spelled(target["table"]), [violations])
        assignment = " = ".join(
            self._stand_in(quote_literal(text)) for text in table_property
        )
        self._sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({assignment})")

    def _key_of(self, table: str) -> list[str]:
        properties = dict(self._sql(f"SHOW TBLPROPERTIES {table}").collect())
        if "primary_key" not in properties:
            raise InvalidSpec(f"{self._spelled(table)} has no primary key to refer to")
        return properties["primary_key"].split(",")

    def _names(self, column_list: str) -> list[str]:
        return [
            re.sub("`(`?)", r"\1", self._spelled(name))
            for name in re.findall(_NAME_PATTERN, column_list)
        ]


def _split_column_list(definition: str) -> tuple[list[str], str]:
    """Split a table definition into the elements of its leading column list and the remaining SQL."""
    if not (open_paren := re.match(r"(?i)\s*\((?!\s*(?:SELECT|WITH)\b)", definition)):
        return [], definition
    elements, start, depth = [], open_paren.end(), 0
    for delimiter in re.finditer("[(<,>)]", definition):
        depth += (delimiter[0] in "(<") - (delimiter[0] in ">)")
        if depth == (delimiter[0] == ","):
            elements.append(definition[start : delimiter.start()].strip())
            start = delimiter.end()
        if not depth:
            return elements, definition[start:]
    return [], definition


def _parse_columns_and_keys(
    elements: list[str],
) -> tuple[list[str], list[tuple[str, re.Match]]]:
    """Separate column definitions from key constraints, pairing inline ones with their column."""
    columns, constraints = [], []
    for element in elements:
        constraint = _KEY_CONSTRAINT.fullmatch(element)
        if constraint and (constraint["primary"] or constraint["foreign"]):
            constraints.append(("", constraint))
        else:
            name, rest = re.match(r"(?s)(\S*)(.*)", element).groups()
            constraints += [
                (name, constraint) for constraint in _KEY_CONSTRAINT.finditer(rest)
            ]
            columns.append(name + _KEY_CONSTRAINT.sub("", rest))
    return columns, constraints
