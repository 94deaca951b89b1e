"""User records: the user service's nested response and the flat producer message.

A response is ``{"results": [user, ...], "info": {...}}`` with a nested user;
the producer keeps ``results[0]`` and flattens it into 25 fields.  The user
table holds eleven strings keyed by a derived ``id``.  All expressions here
are JVM-side column expressions (``from_json``, ``concat_ws``, ``md5``).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Nested user of a user-service response.  Numbers that the flat message
# carries as text (house number, postcode, coordinates) are read as strings,
# which keeps a JSON number's digits.
RESPONSE_SCHEMA = (
    "struct<results: array<struct<"
    "gender: string, "
    "name: struct<title: string, first: string, last: string>, "
    "location: struct<street: struct<number: string, name: string>, city: string, state: string, "
    "country: string, postcode: string, coordinates: struct<latitude: string, longitude: string>, "
    "timezone: struct<description: string>>, "
    "email: string, "
    "login: struct<username: string, password: string>, "
    "dob: struct<date: string, age: int>, "
    "registered: struct<date: string, age: int>, "
    "phone: string, cell: string, "
    "picture: struct<large: string, medium: string, thumbnail: string>, "
    "nat: string>>>"
)

# The producer's flat message: field name -> path in the nested user.
FLAT_FIELDS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "title": "name.title",
    "street": None,
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "timezone": "location.timezone.description",
    "email": "email",
    "username": "login.username",
    "password": "login.password",
    "dob": "dob.date",
    "age": "dob.age",
    "registered_date": "registered.date",
    "registered_age": "registered.age",
    "phone": "phone",
    "cell": "cell",
    "picture_large": "picture.large",
    "picture_medium": "picture.medium",
    "picture_thumbnail": "picture.thumbnail",
    "nationality": "nat",
}

FLAT_MESSAGE_SCHEMA = ", ".join(
    f"{name}: {'int' if name in ('age', 'registered_age') else 'string'}" for name in FLAT_FIELDS)
FLAT_MESSAGE_SCHEMA = f"struct<{FLAT_MESSAGE_SCHEMA}>"

# Columns of the keyed user table, all strings, keyed by id.
USER_TABLE_COLUMNS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
                      "username", "registered_date", "phone", "picture"]
USER_TABLE_SCHEMA = "struct<" + ", ".join(f"{c}: string" for c in USER_TABLE_COLUMNS) + ">"
USER_TABLE_DDL = ", ".join(f"{c} string" for c in USER_TABLE_COLUMNS)


def message_text(value: Column | str) -> Column:
    """A message's bytes as text."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 and one well-formed JSON object, with nothing after it.

    As the only element of an array the text must be complete: Spark's
    parsers stop reading at the end of a first object.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & alone


def parse_response(text: Column) -> Column:
    return F.from_json(text, RESPONSE_SCHEMA)


def street_line(user: Column) -> Column:
    """House number, one space, street name; null if either is missing."""
    street = user["location"]["street"]
    return F.concat(street["number"], F.lit(" "), street["name"])


def flat_fields(user: Column) -> list[Column]:
    """The 25 flat producer fields of a nested user, in message order."""
    cols = []
    for name, path in FLAT_FIELDS.items():
        if path is None:
            cols.append(street_line(user).alias(name))
            continue
        c = user
        for part in path.split("."):
            c = c[part]
        cols.append(c.alias(name))
    return cols


def encode_json(columns: list[str]) -> Column:
    """UTF-8 JSON of the named columns, writing nulls as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def user_id(username: Column, email: Column) -> Column:
    """Stable id: MD5 of 'username:email' laid out 8-4-4-4-12; null if either is null."""
    digest = F.md5(F.concat(username, F.lit(":"), email))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def user_table_row(message: Column) -> list[Column]:
    """The keyed user-table columns of a parsed flat message; the password is dropped."""
    m = message
    address = F.concat_ws(", ", m["street"], m["city"], m["state"], m["country"])
    any_part = (m["street"].isNotNull() | m["city"].isNotNull() | m["state"].isNotNull()
                | m["country"].isNotNull())
    return [
        user_id(m["username"], m["email"]).alias("id"),
        m["first_name"].alias("first_name"), m["last_name"].alias("last_name"),
        m["gender"].alias("gender"),
        F.when(any_part, address).alias("address"),
        m["postcode"].alias("post_code"),
        m["email"].alias("email"), m["username"].alias("username"),
        m["registered_date"].alias("registered_date"), m["phone"].alias("phone"),
        m["picture_large"].alias("picture"),
    ]
