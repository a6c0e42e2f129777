"""Builders for small test feeds. All data is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.schemas import CORE_FIELDS
from feedlens.sources.dataset import TABLES, TOPICS

START = datetime(2024, 3, 8, tzinfo=UTC)

TITLES = (
    None,
    "",
    " \t",
    "Same  Title",
    " same\ttitle\n",
    'a "quote", a \\ and a }',
    "café au lait",
    "café au lait",
    "日本語 のタイトル 🎉",
    "very " * 4000 + "long",
    *(f"story {number} of the day" for number in range(12)),
)
SUBREDDITS = (None, "", "Busy", "busy ", "calm", "other", "ünrouted", *["busy"] * 4)
SCORES = (None, 0, -3, 1, 1, 2, 5, 8, 13, 400, 2**31 - 1, -(2**31))
ROUTES = {"busy": "posts_1", "calm": "posts_2", "other": "posts_3", "unused": "posts_3"}

# Synthetic messages that are deliberately malformed.
MALFORMED_VALUES = (
    None,
    "",
    "not json",
    "{}",
    "7",
    "null",
    '[{"subreddit": "busy", "score": 1}]',
    '{"subreddit": "busy", "score": 1',
    '{"subreddit": "busy", "score": 1} and more',
    '{"subreddit": "busy", "score": 1}{"score": 2}',
    '{"Subreddit": "busy", "score": 1}',
    '{"subreddit": 42, "score": 1, "unknown": {"score": 9}}',
    ' { "score" : "7", "subreddit" : "b\\u0075sy", "created_utc": "soon" } ',
    '{"score": 1.5, "subreddit": "busy", "num_comments": "many"}',
    '{"score": 3000000000, "subreddit": "calm", "text": 12}',
)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, and create other missing tables as empty."""
    for name, schema in TABLES.items():
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet"
            )
    return str(data_dir)


def line(line_id: int, received_at: datetime, **post) -> dict:
    return dict(line_id=line_id, received_at=received_at, value=json.dumps(post))


def message(offset: int, sent_at: datetime, topic: str = "posts_1", **post) -> dict:
    position = dict(topic=topic, msg_partition=0, msg_offset=offset)
    return dict(
        position, msg_time=sent_at, msg_time_type=0, value=json.dumps(post).encode()
    )


def make_edge_case_feed(seed: int = 0) -> dict[str, list[dict]]:
    """Generate three days of low-cardinality data per table, full of ties, duplicates and nulls."""
    generator = _FeedGenerator(seed)
    polls = [generator.poll(poll_id) for poll_id in range(12)]
    posts = [generator.post() for _ in range(60)]
    raw_listings = [generator.sighting(posts) for _ in range(240)]
    listings = list(
        {(row["post_id"], row["fetched_at"]): row for row in raw_listings}.values()
    )
    messages = [
        generator.message(number, generator.choice(listings)) for number in range(300)
    ]
    return {
        "listings": generator.with_repeats(listings),
        "polls": polls,
        "routes": [dict(subreddit=name, topic=topic) for name, topic in ROUTES.items()],
        "seen_ids": [
            dict(post_id=post_id) for post_id in ("p1", "p2", "P3", "p4 ", "gone")
        ],
        "topic_messages": messages,
        "socket_lines": [generator.line(line_id) for line_id in range(300)],
        **{
            f"archive_{number}": generator.with_repeats(
                [generator.post() for _ in range(70)] + posts
            )
            for number in (1, 2, 3)
        },
        "core_archive": generator.with_repeats(
            [generator.post() for _ in range(60)] + [{}]
        ),
        "score_log": generator.with_repeats([generator.reading() for _ in range(150)]),
        "consumer_offsets": [generator.commit(commit_id) for commit_id in range(40)],
    }


class _FeedGenerator(random.Random):
    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def time(self) -> datetime:
        """Return a timestamp within a microsecond of a half-hour boundary or of 00:10.

        Generated timestamps are often exactly 30 minutes or one day apart.
        """
        return timestamp_at(
            days=self.randrange(3),
            minutes=self.choice((0, 0, 0, 10, 30, 60, 120, 600, 1410)),
            microseconds=self.choice((0, 0, 0, 1, -1)),
        )

    def post(self) -> dict:
        created = self.time().timestamp()
        ingested = self.time().replace(tzinfo=None).isoformat()
        invalid_times = (
            None,
            "junk",
            "2024-02-30T10:00:00",
            "2024-03-08T24:00:00",
            "2024-03-08 10:00",
        )
        return dict(
            text=self.choice(TITLES),
            subreddit=self.choice(SUBREDDITS),
            score=self.choice(SCORES),
            num_comments=self.choice((None, -1, 0, 3, 3, 17)),
            created_utc=self.choice((None, 0.0, -1.0, created * 1000, *[created] * 12)),
            ingest_time=self.choice((*invalid_times, *[ingested] * 12)),
        )

    def poll(self, poll_id: int) -> dict:
        return dict(
            poll_id=poll_id,
            run_id=self.randrange(3),
            iteration=self.choice((1, 1, 2, 3)),
            subreddit=self.choice((*ROUTES, "ünrouted")),
            polled_at=self.time(),
        )

    def sighting(self, posts: list[dict]) -> dict:
        """Generate a listing row, skewed so that one post accounts for a third of all rows.

        Poll 0 is never referenced, and poll 12 is missing from the polls table.
        """
        index = 0 if self.random() < 1 / 3 else self.randrange(len(posts))
        post = posts[index] if self.random() < 0.9 else self.post()
        metadata = dict(
            post_id=f"p{index}", fetched_at=self.time(), poll_id=self.randint(1, 12)
        )
        return post | metadata | dict(title=post["text"], score=self.choice(SCORES))

    def value(self, post: dict) -> str | None:
        valid_json = json.dumps(post, ensure_ascii=self.random() < 0.5)
        return self.choice(MALFORMED_VALUES) if self.random() < 0.2 else valid_json

    def message(self, number: int, listing: dict) -> dict:
        post = {name: listing[name] for name in (*CORE_FIELDS, "created_utc")}
        text = self.value(post | {"timestamp": listing["ingest_time"]})
        value = None if text is None else text.encode()
        return dict(
            topic=self.choice(TOPICS),
            msg_partition=self.randrange(2),
            msg_offset=number + number // 50 * 2**16,
            msg_time=listing["fetched_at"]
            + timedelta(minutes=self.choice((0, 10, 30, 60))),
            msg_time_type=0,
            value=b'{"subreddit": "\xff"}' if self.random() < 0.02 else value,
        )

    def line(self, line_id: int) -> dict:
        post = self.post()
        value = self.value({name: post[name] for name in CORE_FIELDS})
        return dict(line_id=line_id, received_at=self.time(), value=value)

    def commit(self, commit_id: int) -> dict:
        """Generate an offset commit. Partition 2 and the topic `posts_0` have no messages."""
        return dict(
            commit_id=commit_id,
            consumer=self.choice(
                ("archiver", "archiver", "archiver", "Archiver", "rare")
            ),
            topic=self.choice(("posts_0", *TOPICS[:2], *TOPICS)),
            msg_partition=self.choice((0, 0, 0, 1, 2)),
            committed_offset=self.choice(
                (0, 20, 20, 49, 2**16, 2**16 + 70, 3 * 2**16, 2**40)
            ),
            committed_at=self.time(),
        )

    def reading(self) -> dict:
        return dict(
            subreddit=self.choice(SUBREDDITS),
            average_score=self.choice((None, 1.0, 1.0, 2.5, -3.0)),
            snapshot_time=self.time().replace(microsecond=0),
        )
