"""A small table of labelled web addresses to train the address filter from.

The subjects are those that public block lists and directories sort sites by.
Every subject is combined with the same additions, hosts and page paths, so that
only the subject tells the two kinds apart.  Ordinary subjects outnumber the others,
as they do on the web: an address that resembles neither is let through.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

# Gambling, adult content, drug sales, fraud and piracy, advertising and spam.
UNWANTED = """casino poker betting roulette blackjack jackpot slots bingo porn xxx sexcams escorts hentai nudes erotic adult
viagra cialis steroids pills pharmacy payday-loans get-rich-quick free-prizes replica-watches warez keygen cracked-games
malware phishing adserver ads popups tracker clickbait spam backlinks followers""".split()
# Public life, learning, nature, crafts, trade, technology and leisure.
ORDINARY = """news weather parliament court police hospital library museum archive university school kindergarten
mathematics physics chemistry biology geology astronomy history philosophy economics grammar dictionary encyclopedia translation
garden forest birds fishing zoo climate ocean mountains farm bakery carpenter pottery knitting plumber architects furniture
restaurant recipes coffee hotel railway airport harbour bicycle insurance bank taxes software database kernel developer electronics
theatre cinema orchestra radio television magazine poetry books photography chess football tennis sailing hiking marathon
parents charity church genealogy energy heating recycling city village travel maps forum journal science health children""".split()
# Site names and the places where sites live: own domains and shared hosts.
ADDITIONS = ("{}", "best-{}", "{}-online", "my{}", "{}24", "the-{}-site", "{}-club", "new{}")
PLACES = ("{}.com", "www.{}.org", "{}.net", "www.{}.info", "{}.de", "{}.blogs.com", "m.{}.co.uk", "{}.sites.org", "shop.{}.com", "blog.{}.net", "{}.pages.net")
PAGES = ("", "/", "/index.html", "/en/about", "/2023/05/14/first-page", "/article/1234", "/de/contact.html")


def labelled_addresses() -> list[tuple[str, int]]:
    """All addresses with their labels, 1 for unwanted ones."""
    draw = Random(1)
    return [(f"https://{draw.choice(PLACES).format(addition.format(subject))}{draw.choice(PAGES)}", label)
            for label, subjects in ((1, UNWANTED), (0, ORDINARY)) for subject in subjects for addition in ADDITIONS]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The addresses as a table of ``url`` and ``label``."""
    return spark.createDataFrame(labelled_addresses(), "url string, label int")
