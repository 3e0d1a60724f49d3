"""Small hand-made tables.  Items 1-3 share a vector, 5 and 6 share a title,
8 has null genres; user 1's rows are not adjacent and user 2 sits exactly on
threshold 3; item 99 is not in the catalog."""

ITEMS = [
    (1, "Alpha (1990)", "Action|Sci-Fi"),
    (2, "Beta, The (1991)", "Action|Sci-Fi"),
    (3, "Gamma (1992)", "Sci-Fi|Action"),
    (4, 'Délta "4" (1993)', "Drama"),
    (5, "Echo (1994)", "Drama|Film-Noir"),
    (6, "Echo (1994)", "Action|Drama"),
    (7, "Foxtrot", "(no genres listed)"),
    (8, "Golf (1996)", None),
]
ITEMS_SCHEMA = "item_id long, title string, genres string"

RATINGS = [
    (1, 1, 5.0), (1, 2, 4.0), (2, 2, 5.0), (2, 4, 3.0), (2, 6, 3.0), (3, 1, 4.0), (3, 5, 4.5), (4, 7, 2.5),
    (5, 1, 1.5), (5, 3, 2.0), (5, 4, 5.0), (5, 6, 4.5), (6, 99, 4.0), (7, 5, 3.0), (7, 6, 3.0), (1, 4, 1.0),
    (1, 5, 2.0),
]
RATINGS_SCHEMA = "user_id long, item_id long, rating double, ts long"

# Factors: users 1 and 5, items 1, 2 and 4.
USER_FACTORS = [(1, [2.0, 1.0]), (5, [0.5, 2.0])]
ITEM_FACTORS = [(1, [2.5, 0.5]), (2, [2.0, 0.0]), (4, [0.0, 2.5])]
FACTORS_SCHEMA = "id long, features array<float>"


def items(spark):
    return spark.createDataFrame(ITEMS, ITEMS_SCHEMA)


def ratings(spark):
    return spark.createDataFrame([(u, i, r, 1_600_000_000 + n) for n, (u, i, r) in enumerate(RATINGS)],
                                 RATINGS_SCHEMA)


def factors(spark, rows):
    return spark.createDataFrame(rows, FACTORS_SCHEMA)
