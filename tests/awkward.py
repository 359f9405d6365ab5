"""Edge-case test tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json

from tests.builders import (
    MISSING,
    at,
    rss_with_descriptions,
    entries,
    message,
    payload,
    place,
    rss,
    status,
)

LONG_TEXT = "filler " * 3000 + "love ACME"

STATUSES = [
    # Exact duplicates, and redeliveries that change the text, place, language or retweet marker.
    *[status(1, "Good, GOOD bad! $ACME", tags=["a", "b"])] * 4,
    status(1, "loss acme", received_at=at(seconds=9), tags=["c"]),
    status(1, "nothing here", received_at=at(seconds=9.5), lang="fr"),
    status(1, "love", received_at=at(seconds=10), lang="en"),
    status(1, None, received_at=at(days=3), retweet_count=None),
    status(2, "bad acme", place=None, tags=["a", "b", "a", "", None]),
    status(2, "bad bad bolt", received_at=at(hours=1)),
    status(2, "gain", received_at=at(hours=1, microseconds=1), retweeted_status_id=1),
    status(3, "love bolt", retweeted_status_id=1, retweeted_author_id=1, author_id=2),
    status(3, "love bolt", received_at=at(days=2), author_id=2),
    # Text edge cases.
    status(4, "", lang=""),
    status(5, "meh", lang="EN", followers=None),
    status(6, "isn't good café good_day Kelvin ХОРОШО 🙂", lang="en ", followers=-5),
    status(
        7,
        'quote " slash \\ tab \t bell \x07 \x1f end\r\n',
        author=None,
        retweet_count=0,
    ),
    status(
        8,
        'good " \\ \t \x07 \x1f /   bad',
        tags=["é", "Z", "🙂", "ｚ"],
        retweet_count=0,
    ),
    status(
        9, LONG_TEXT, at(hours=23, minutes=59, seconds=59), followers=2**40, author_id=3
    ),
    # Place edge cases.
    status(10, place=place("Austin ,TX,"), tags=[]),
    status(11, place=place("Austin,")),
    status(12, place=place("Austin, TX, USA")),
    status(13, place=place("Austin\t,\nTX , , ")),
    status(14, place=place(" Austin, TX")),
    status(15, place=place("Austin,\xa0TX ")),
    status(16, place=place(", TX", name=None)),
    status(17, place=place("Austin,, TX")),
    status(18, place=place(place_type="admin", country="")),
    status(19, place=dict.fromkeys(place())),
    # Sessions: gaps of exactly 30 minutes and just over, and a late post that merges two sessions.
    status(20, "bad acme", at(days=1), author_id=4, tags=["b", "c"]),
    status(21, "loss acme", at(days=1, minutes=30), author_id=4, tags=["b", "c"]),
    status(22, "good acme", at(days=1, minutes=60, seconds=1), author_id=4, tags=["b"]),
    status(23, "bad", at(days=1, minutes=110), author_id=4, tags=["b", "B"]),
    status(24, "gain", at(days=1, minutes=85), author_id=4, received_at=at(days=4)),
    # An hour that would trigger an alert if evaluated before its last posts arrive.
    *(status(25 + n, "bad bolt", at(days=2, minutes=n), author_id=5) for n in range(3)),
    *(
        status(28 + n, "good bolt", at(days=2, minutes=58 + n), author_id=5)
        for n in range(2)
    ),
    # Posts on the boundaries of the six-hour windows before and after a news record.
    *(
        status(
            30 + n, "gain Acme", at(days=5, hours=hours, seconds=seconds), author_id=6
        )
        for n, (hours, seconds) in enumerate(
            [(0, -1), (0, 0), (6, -1), (6, 0), (12, 0), (12, 1)]
        )
    ),
    status(36, "love love love love love love love acme", at(days=9), author_id=6),
    status(37, "loss bolt", at(days=7), author_id=7),
    # A reply chain, a self-reply, and replies to a later post, a retweet and an unknown post.
    *(
        status(
            41 + n,
            "loss",
            author_id=8 + n % 3,
            reply_to_status_id=40 + n,
            retweet_count=n % 2,
        )
        for n in range(9)
    ),
    status(50, reply_to_status_id=50),
    status(51, reply_to_status_id=52),
    status(52, reply_to_status_id=51),
    status(53, reply_to_status_id=3),
    # Retweets: a self-retweet, an unknown original post, a null retweeted author, and a cycle.
    status(60, retweeted_status_id=1, retweeted_author_id=1),
    status(
        61, retweeted_status_id=99, retweeted_author_id=9, author_id=2, followers=None
    ),
    status(62, retweeted_status_id=2, author_id=3, followers=None),
    status(63, retweeted_status_id=3, retweeted_author_id=2),
    status(64, retweeted_status_id=1, retweeted_author_id=1, author_id=2),
]

NEWS = [
    ("n01", "ACME", at(), "First", "l/1", "good gain"),
    ("n02", "ACME", at(), "Same minute", "l/1", "not good enough, not good; not bad"),
    ("n03", "ACME", at(days=1), None, "l/1", None),
    ("n04", "ACME", at(days=1), "Again", "l/2", "good gain"),
    ("n05", "ACME", at(days=5, hours=6), "Tie", "", "<b>bad</b> can't stand still"),
    ("n06", "ACME", at(days=5, hours=6), "Tie", None, "good bad"),
    ("n07", "ACME", at(days=9), ' "Padded"\\\n', "l/3", LONG_TEXT),
    ("n08", "acme", at(days=2), "", "l/1", "loss loss not"),
    ("n09", "BOLT", at(days=1, hours=20), "Blank", "l/4", "  "),
    ("n10", "BOLT", at(days=2, minutes=1), "Zero", "L/4", "meh"),
    ("n11", "ACME.B", at(days=3), "Üni code", "l/5", "twice twice"),
    ("n12", "", at(days=3), "No company", "l/5", "love"),
]

PAYLOADS = [
    payload(),
    payload(text="loss"),
    payload(id_str="2", retweeted=True, retweet_count=2**40),
    payload(id_str="3", retweeted_status={}, entities=[]),
    payload(
        id_str="4",
        retweeted_status=None,
        entities={"hashtags": [{"text": 7}, 7, {}, None]},
    ),
    payload(id_str="5", place={}, text="café \U0001f642 bad"),
    payload(id_str=6),
    payload(id="7", id_str="07", retweet_count="2"),
    payload(id=8.0, id_str="8", retweet_count=2.0),
    payload(id_str="9", retweet_count=2**63),
    payload(id_str="10", user={"followers_count": 1, "lang": "en"}, entities=MISSING),
    payload(id_str="11", user={"followers_count": 1, "lang": None}),
    payload(id_str="12", place="Austin"),
    payload(id_str="13", place=place(name=None), retweeted=0),
    payload(id_str="14", text=None),
    payload(id_str="15", delete={"status": {"id_str": "9"}}),
    payload(id_str="16", limit=3),
    payload(id_str="17") + " junk",
    payload(id_str="18") + "]",
    payload(id_str="19") + "," + payload(id_str="20"),
    payload(id_str="21")[:-5],
    f"[{payload(id_str='22')}]",
    json.dumps({"delete": {"status": {"id_str": "2"}}}),
    json.dumps({"delete": {"status": {"id_str": "23"}}}),
    json.dumps({"delete": {"status": {"id_str": 3}}}),
    json.dumps({"limit": {}}),
    *(None, "", " ", "null", "7", "{}"),
    f" {payload(id_str='23')}\n",
]

MESSAGES = [
    message(),
    message(),
    message(
        hashtags=["b", "", "B", "b"], relay="extra", stateCode="", followerCount=2**40
    ),
    message(retweet=True),
    message(hashtags=["a", None]),
    message(hashtags=["a", 7]),
    message(hashtags="a"),
    message(id=1),
    message(retweet="false"),
    message(followerCount="10"),
    message(city=MISSING),
    message(lang=None),
    f"[{message()}]",
    message()[:-1],
    None,
]

DOCS = [
    {
        "lead_paragraph": "Pineapple gain",
        "headline": {"main": "ACME"},
        "pub_date": "2015-06-10",
    },
    None,
    {
        "abstract": " APPLE ",
        "headline": "Thunderbolts",
        "pub_date": "2015-06-11T23:59:00-0400",
    },
    7,
    {
        "lead_paragraph": "apple acme loss",
        "byline": [],
        "news_desk": "",
        "pub_date": "2015-06-12",
    },
    {
        "lead_paragraph": 7,
        "headline": {"main": 7},
        "abstract": "apple",
        "pub_date": "2015-06-31",
    },
    {
        "headline": "ac",
        "abstract": "me",
        "byline": {"original": "By Apple"},
        "news_desk": "Acme",
    },
    {},
]
RESPONSES = [
    json.dumps({"docs": DOCS}),
    json.dumps({"docs": None, "response": {"docs": DOCS[:3]}}),
    json.dumps({"docs": [], "response": {"docs": DOCS}}),
    json.dumps({"docs": DOCS})[:-1],
    json.dumps({"fault": "rate limit"}),
    None,
]

FEEDS = [
    (
        "ACME",
        at(days=2),
        rss_with_descriptions("good gain", "good gain", "meh", " ", "nothing"),
    ),
    ("ACME", at(days=1), rss_with_descriptions("good gain", "loss")),
    ("ACME", at(days=3), rss("<title>loss</title>", "<link>l/1</link>")),
    ("acme", at(days=3), "<feed><entry><summary>good gain</summary></entry></feed>"),
    (
        "",
        at(),
        "<r:RDF xmlns:r='r'><item><title>bad</title><description/></item></r:RDF>",
    ),
    ("A/B=C", at(), rss_with_descriptions(LONG_TEXT)),
    ("BOLT", at(), rss()),
    ("BOLT", at(days=1), rss_with_descriptions("profit & loss")),
    ("DEAD", at(), "<html><channel><item><title>good</title></item></channel></html>"),
    ("DEAD", at(), None),
]

TABLES = {
    "statuses": STATUSES,
    "news_items": NEWS,
    "status_payloads": [(i, at(hours=i), text) for i, text in enumerate(PAYLOADS)],
    "post_messages": [(i, at(hours=i), None, text) for i, text in enumerate(MESSAGES)],
    "search_responses": [(i, "apple", at(), text) for i, text in enumerate(RESPONSES)],
    "feed_fetches": [(i, *feed) for i, feed in enumerate(FEEDS)],
    "labeled_posts": [
        (1, "the good good gain", "positive", 0),
        (2, "the bad loss", "negative", 0),
        (3, "the good", "positive", 1),
        (4, "the bad rare", "negative", 1),
        (5, "the good bad", "neutral", 2),
        (6, None, "positive", 7),
        (7, "the good", "positive", 1),
        (8, "good", "unsure", 3),
        (9, "bad", None, 0),
    ],
    "lexicon": entries(
        ("good", 1),
        ("twice", 4),
        ("twice", -4),
        ("Bad", 9),
        ("", 5),
        (":-)", 2),
        ("café", 2),
        ("хорошо", 3),
        ("kelvin", 1),
        ("can't", -1),
        ("can't stand", -3),
        ("stand still", -1),
        ("not good", -2),
        ("not-good enough", -4),
    ),
    "lexicon_files": [
        ("plain.txt", "good\t-1\nloss\t+2\tnote\r\n\t0\rgood\t-009"),
        ("ended.txt", "love\t2147483647\r\n"),
        ("empty.txt", ""),
        ("newline.txt", "\n"),
        ("blank.txt", "good\t1\n\n"),
        ("padded.txt", "good\t 1"),
        ("large.txt", "good\t2147483648"),
        ("mixed.txt", "word\tscore\ngood\t1\nbad\t1.5\nloss\ngain\t٣"),
    ],
    "lexicon_uploads": [
        (1, at(seconds=1), "ended.txt"),
        (3, at(days=1), "plain.txt"),
        (2, at(days=1), "ended.txt"),
        *(
            (4 + n, at(days=2), name)
            for n, name in enumerate(["blank.txt", "empty.txt", None])
        ),
        (7, at(days=5, hours=6), "ended.txt"),
        (8, at(days=7), "Plain.txt"),
    ],
    "companies": [
        ("ACME", "Acme Works", "Acme", "tools"),
        ("ACME.B", "Acme Works B", "acme", "tools"),
        ("BOLT", "Bolt Labs", "bolt", None),
        ("NONE", "No Keyword", None, None),
        ("VOID", "Empty Keyword", "", "tools"),
    ],
}
