"""Loading plain SQL dumps stored one line per row.

Lines form statements: a statement ends at the end of a line that, after
trailing white space, ends with ';' outside a quoted string. Comment lines,
``\\`` commands and blank lines outside a statement stand alone. After a line
``COPY table (columns) FROM stdin;`` come lines of data, up to a line ``\\.``.

What a line is depends on every line before it. The split needs no sequential
reading of a file all the same: dumps are cut into blocks of lines, and each block
is summed up by what it makes of every possible state before it. Going through
these sums gives the state at the start of each block, and then each block is read
once more from there. However long a file is, this takes the same number of
shuffles, and no task holds more than a block or one row per block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.session import shared_root

#: Between statements, inside one, inside a quoted string, and in the data of a COPY.
OUT, IN, IN_QUOTE, DATA = range(4)
#: What a line can be, added up: one that stands alone, has an odd number of quotes, ends in ';', starts or ends data.
ALONE, ODD, ENDS, COPIES, STOPS = 1, 2, 4, 8, 16

BLOCK_LINES = 10_000

COPY_PATTERN = r"(?i)^\s*COPY\s+(\S+)\s*\(([^)]*)\)\s*FROM\s+stdin\b[^;]*;\s*$"
INSERT_PATTERN = r"(?is)^\s*INSERT\s+INTO\s+([^\s(]+)\s*(?:\(([^)]*)\))?\s*(?:OVERRIDING\s+\w+\s+VALUE\s+)?VALUES\s*"
INSERT_END = r"(?is)\s*(?:ON\s+CONFLICT\s+DO\s+NOTHING\s*)?;\s*$"
CREATE_PATTERN = r"(?is)^\s*CREATE\s+(?:UNLOGGED\s+)?TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([^\s(]+)\s*\((.*)\)[^)]*;\s*$"
NOT_A_COLUMN = r"(?i)^(CONSTRAINT|PRIMARY|UNIQUE|CHECK|FOREIGN|EXCLUDE|LIKE)\b"
VALUE = r"(?:'[^']*+(?:''[^']*+)*+'|[^\s,()']++)"
VALUE_LIST = rf"\(\s*+{VALUE}\s*+(?:,\s*+{VALUE}\s*+)*+\)"
DATABASE_COMMAND_PATTERN = r"(?i)\b(DROP|CREATE)\s+DATABASE\b"


def next_state(kind: int, state: int) -> int:
    """The state after a line of some kind, given the one before it."""
    if state == DATA:
        return OUT if kind & STOPS else DATA
    if state == OUT and kind & ALONE:
        return OUT
    if state == OUT and kind & COPIES:
        return DATA
    if (state == IN_QUOTE) != bool(kind & ODD):
        return IN_QUOTE
    return OUT if kind & ENDS else IN


NEXT = [[next_state(kind, state) for state in range(4)] for kind in range(32)]


def _kinds(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    quotes = F.length(line) - F.length(F.replace(line, F.lit("'"), F.lit("")))
    tests = {
        ALONE: line.startswith("--") | line.startswith("\\") | line.rlike(r"^\s*$"),
        ODD: quotes % 2 == 1,
        ENDS: line.rlike(r";\s*$"),
        COPIES: line.rlike(COPY_PATTERN),
        STOPS: line == "\\.",
    }
    kind = sum((F.when(test, value).otherwise(0) for value, test in tests.items()), F.lit(0))
    return lines.select("dump_name", "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), kind.cast("int").alias("kind"))


def _walk(lines: pa.Table, state: int, first: int) -> tuple[list[int], list[int]]:
    """The state after each line, and the first line of what it belongs to."""
    states, firsts = [], []
    for number, kind in zip(lines["line_no"].to_pylist(), lines["kind"].to_pylist()):
        if state == OUT and not kind & ALONE:
            first = number
        state = NEXT[kind][state]
        states.append(state)
        firsts.append(first)
    return states, firsts


def line_states(lines: DataFrame) -> DataFrame:
    """``dump_name, line_no, start, after, first, alone``: the state before and
    after each line and the first line of the statement or COPY it belongs to."""
    shared_root(lines.sparkSession)
    kinds = _kinds(lines)
    dump = kinds.schema["dump_name"].dataType.simpleString()

    def sum_up(block: pa.Table) -> pa.Table:
        ends = [_walk(block.sort_by("line_no"), state, 0) for state in range(4)]
        row = {"dump_name": block["dump_name"][0].as_py(), "block": block["block"][0].as_py(), "states": [s[-1] for s, _ in ends], "firsts": [f[-1] for _, f in ends]}
        return pa.Table.from_pylist([row], pa.schema([block.schema.field("dump_name"), ("block", pa.int64()), ("states", pa.list_(pa.int32())), ("firsts", pa.list_(pa.int64()))]))

    def starts(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        state, first, found = OUT, 0, []
        for states, firsts in zip(blocks["states"].to_pylist(), blocks["firsts"].to_pylist()):
            found.append((state, first))
            state, first = states[state], firsts[state] or first
        out = blocks.select(["dump_name", "block"]).append_column("state", pa.array([s for s, _ in found], pa.int32()))
        return out.append_column("first", pa.array([f for _, f in found], pa.int64()))

    def read(block: pa.Table, start: pa.Table) -> pa.Table:
        block, state = block.sort_by("line_no"), start["state"][0].as_py()
        states, firsts = _walk(block, state, start["first"][0].as_py())
        out = block.select(["dump_name", "line_no"]).append_column("start", pa.array([state, *states[:-1]], pa.int32()))
        out = out.append_column("after", pa.array(states, pa.int32())).append_column("first", pa.array(firsts, pa.int64()))
        return out.append_column("alone", pa.array([bool(k & ALONE) for k in block["kind"].to_pylist()]))

    number = kinds.schema["line_no"].dataType.simpleString()
    sums = kinds.groupBy("dump_name", "block").applyInArrow(sum_up, f"dump_name {dump}, block bigint, states array<int>, firsts array<bigint>")
    begun = sums.groupBy("dump_name").applyInArrow(starts, f"dump_name {dump}, block bigint, state int, first bigint")
    begun = begun.toDF("__dump", "__block", "state", "first")
    both = kinds.groupBy("dump_name", "block").cogroup(begun.groupBy("__dump", "__block"))
    return both.applyInArrow(read, f"dump_name {dump}, line_no {number}, start int, after int, first bigint, alone boolean").checkpoint()


def tagged_lines(lines: DataFrame) -> DataFrame:
    """Each line once, with its states."""
    lines = lines.dropDuplicates(["dump_name", "line_no"])
    return lines.join(line_states(lines), ["dump_name", "line_no"])


def statements(lines: DataFrame) -> DataFrame:
    """``dump_name, line_no, statement``: each statement with the number of its first line.

    Lines that stand alone outside a statement and the data of COPY give nothing.
    """
    return _statements(tagged_lines(lines))


def _statements(tagged: DataFrame) -> DataFrame:
    """Statements of tagged lines. Only those spanning several lines are grouped; single-line ones pass straight through."""
    tagged = tagged.where((F.col("start") != DATA) & (F.col("after") != DATA) & ~((F.col("start") == OUT) & F.col("alone")))
    # A statement counts once a line ends it outside any quote; one that never
    # ends (an unterminated quote runs to the end of the file) yields nothing
    # and is never gathered into one task.
    ended = tagged.where(F.col("after") == OUT).select("dump_name", "first").distinct()
    tagged = tagged.join(ended, ["dump_name", "first"], "left_semi")
    continued = tagged.where(F.col("start") != OUT).select("dump_name", F.col("first").alias("line_no")).distinct()
    multi_firsts = continued.withColumn("__multi", F.lit(True))
    marked = tagged.join(
        multi_firsts.withColumnRenamed("line_no", "first"), ["dump_name", "first"], "left"
    ).withColumn("__multi", F.coalesce("__multi", F.lit(False)))
    single = marked.where(~F.col("__multi")).select("dump_name", "line_no", F.col("line").alias("statement"))
    grouped = (
        marked.where(F.col("__multi"))
        .groupBy("dump_name", "first")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts"))
        .select(
            "dump_name",
            F.col("first").alias("line_no"),
            F.array_join(F.transform("__parts", lambda p: p["line"]), "\n").alias("statement"),
        )
    )
    return single.unionByName(grouped)


def _decode(token, backslash_escapes: bool):
    quoted = token.startswith("'")
    body = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit("''"), F.lit("'"))
    if backslash_escapes:
        # Doubled backslashes stand between the parts, so what is left in a part is a line break.
        breaks = lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
        parts = F.transform(F.split(body, r"\\\\"), breaks)
        body = F.array_join(parts, "\\")
    return (
        F.when(token.isNull() | F.upper(token).isin("NULL", "DEFAULT"), F.lit(None).cast("string")).when(quoted, body).otherwise(token)
    )


def _value_lists(body: Column, backslash_escapes: bool) -> Column:
    """The value lists of an INSERT, each an array of texts by position; NULL if anything else is left between them.

    DEFAULT gives NULL, as a dump does not say what it stands for.
    """
    read = lambda one: F.transform(F.regexp_extract_all(one, F.lit(VALUE), F.lit(0)), lambda t: _decode(t, backslash_escapes))
    whole = F.regexp_replace(body, VALUE_LIST, "").rlike(r"^[\s,]*$") & body.rlike(VALUE_LIST)
    return F.when(whole, F.transform(F.regexp_extract_all(body, F.lit(VALUE_LIST), F.lit(0)), read))


def _names(text: Column) -> Column:
    return F.transform(F.split(text, ","), lambda c: F.trim(F.replace(c, F.lit('"'), F.lit(""))))


def _inserts(stmts: DataFrame, backslash_escapes: bool) -> DataFrame:
    """``dump_name, line_no, table_name, columns`` (NULL if not listed) and ``lists`` of every INSERT statement."""
    s = F.col("statement")
    listed = F.regexp_extract(s, INSERT_PATTERN, 2)
    body = F.regexp_replace(F.regexp_replace(s, INSERT_PATTERN, ""), INSERT_END, "")
    return stmts.where(s.rlike(INSERT_PATTERN)).select(
        "dump_name", "line_no", F.regexp_extract(s, INSERT_PATTERN, 1).alias("table_name"),
        F.when(listed != "", _names(listed)).alias("columns"), _value_lists(body, backslash_escapes).alias("lists"),
    )


def parse_inserts(stmts: DataFrame, backslash_escapes: bool = False, skip_database_commands: bool = True) -> DataFrame:
    """``dump_name, line_no, table_name, values``: INSERT statements with their values by column.

    A statement with several value lists gives one row for each; one whose
    values do not fit its columns, or that names none, has NULL ``values``
    (:func:`load_tables` finds the columns in the dump). Statements that speak of
    creating or dropping a database, be it in a text, are skipped unless
    ``skip_database_commands`` is off. Anything that is not an INSERT gives no
    row. ``backslash_escapes`` reads the texts that
    :func:`strongbox.sources.exports.insert_statements` writes.
    """
    if skip_database_commands:
        stmts = stmts.where(~F.col("statement").rlike(DATABASE_COMMAND_PATTERN))
    fits = F.forall("lists", lambda values: F.size(values) == F.size("columns"))
    maps = F.transform("lists", lambda values: F.map_from_arrays("columns", values))
    return _inserts(stmts, backslash_escapes).select("dump_name", "line_no", "table_name", F.explode_outer(F.when(fits, maps)).alias("values"))


def _copied(field: Column) -> Column:
    """A value of COPY's text format: ``\\N`` is NULL, and a backslash gives the next character or a control character."""
    controls = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

    def part(text: Column) -> Column:
        for letter, character in controls.items():
            text = F.replace(text, F.lit("\\" + letter), F.lit(character))
        codes = F.raise_error(F.concat(F.lit("characters given by number are not read: "), field))
        return F.when(text.rlike(r"\\[0-7x]"), codes).otherwise(F.replace(text, F.lit("\\"), F.lit("")))

    # Doubled backslashes stand between the parts, so every backslash left in a part begins a pair.
    decoded = F.array_join(F.transform(F.split(field, r"\\\\"), part), "\\")
    return F.when(field == "\\N", F.lit(None).cast("string")).when(F.contains(field, F.lit("\\")), decoded).otherwise(field)


def load_tables(lines: DataFrame, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Per table, ``dump_name`` and the columns of its schema (simple types) of every row that dumps put into it by COPY or INSERT.

    Values go to the columns that the statement names, or else to those of the
    dump's CREATE TABLE; columns that it does not name are NULL. A row that
    cannot be read stops the job: wrong number of values, a value that its type
    does not hold, or an INSERT that is no plain list of values.
    """
    tagged = tagged_lines(lines)
    return {table: _loaded(tagged, table, schema) for table, schema in schemas.items()}


def _loaded(tagged: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    header = F.col("line")
    copies = tagged.where((F.col("start") == OUT) & (F.col("after") == DATA) & (F.regexp_extract(header, COPY_PATTERN, 1) == table))
    copies = copies.select("dump_name", "first", _names(F.regexp_extract(header, COPY_PATTERN, 2)).alias("columns"))
    data = tagged.where((F.col("start") == DATA) & (F.col("after") == DATA)).select("dump_name", "first", "line")
    copied = data.join(copies, ["dump_name", "first"]).select("dump_name", "columns", F.transform(F.split("line", "\t", -1), _copied).alias("values"))

    stmts = _statements(tagged)
    s = F.col("statement")
    body = F.regexp_extract(s, CREATE_PATTERN, 2)
    for _ in range(3):
        body = F.regexp_replace(body, r"\([^()]*\)", "")
    parts = F.filter(F.transform(F.split(body, ","), F.trim), lambda c: ~F.ltrim(c).rlike(NOT_A_COLUMN))
    parts = F.transform(parts, lambda c: F.regexp_extract(c, r'^\s*"?([^\s"]+)', 1))
    made = stmts.where(F.regexp_extract(s, CREATE_PATTERN, 1) == table).groupBy("dump_name").agg(F.max_by(parts, "line_no").alias("made"))
    inserted = _inserts(stmts, backslash_escapes=False).where(F.col("table_name") == table).join(made, "dump_name", "left")
    unread = F.raise_error(F.concat(F.lit("cannot read the INSERT at line "), F.col("line_no").cast("string"), F.lit(" of "), F.col("dump_name")))
    lists = F.coalesce("lists", unread.cast("array<array<string>>"))
    inserted = inserted.select("dump_name", F.coalesce("columns", "made").alias("columns"), F.explode(lists).alias("values"))

    rows = copied.unionByName(inserted)
    wrong = F.raise_error(F.concat(F.lit(f"a row of {table} has other columns than named: "), F.to_json("values"))).cast("array<string>")
    rows = rows.withColumn("values", F.when(F.size("values") == F.size("columns"), F.col("values")).otherwise(wrong))

    def typed(field: T.StructField) -> Column:
        text = F.get("values", F.array_position("columns", field.name).cast("int") - 1)
        value = text.try_cast(field.dataType)
        failed = F.raise_error(F.concat(F.lit(f"not a value of {field.name}: "), text)).cast(field.dataType)
        return F.when(text.isNotNull() & value.isNull(), failed).otherwise(value).alias(field.name)

    return rows.select("dump_name", *map(typed, schema.fields))


def load_inserts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of ``schema`` (simple types only) from files with one exported INSERT statement per line."""
    lines = spark.read.option("lineSep", "\n").text(path)
    stmts = lines.select(F.input_file_name().alias("dump_name"), F.lit(0).alias("line_no"), F.col("value").alias("statement"))
    parsed = parse_inserts(stmts, backslash_escapes=True, skip_database_commands=False)
    return parsed.select(*[F.col("values")[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
