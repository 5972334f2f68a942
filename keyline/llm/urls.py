"""URL filter: explicit host and path rules, then logistic regression on character n-grams.

Host and path are cut into overlapping character n-grams, hashed into a fixed number of cells.
The regression is fitted on a small table of labelled URLs; its weights become one array in the
expression that scores a URL, so the filter is a plain projection without joins or shuffles.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = 1 << 15
ALLOW, BLOCK = "allow", "block"

# Made-up site names that show the two labels. Each kind of unwanted site has a line or two; the
# ordinary ones share its harmless words, such as "free", "best", "shop", "track" and "farm".
BLOCKED_SITES = """
royalcasino casinobonus24 grandcasinos vegas-slots slotmachines-online jackpot-spins pokerstarsclub
onlinepoker-room texas-holdem-cash sportsbetting-tips livebetting bets24 betmaster bookmaker-odds
roulette-wheel blackjack-live lottery-winners gambling-guide bingo-jackpots
viagra-online cialis-discount canadian-pharmacy-meds no-prescription-pills dietpills-shop painpills-direct
weightloss-miracle steroids-store xanax-express generic-viagra buy-tramadol pharmacy-discounts
pornvideos free-porn-tube xxx-movies sexcams-live adultvideos adultdating hot-escorts nudegirls
hentai-gallery webcamsex eroticstories milf-tube escort-agency adult-chat sexshop-toys
adserver adserv-media ads-delivery popunder-ads bannerads-network clicktracker adtracking trackingpixel
affiliate-clicks adclick-exchange pixeltrack-cdn retarget-ads popads-media
buy-backlinks backlinks-cheap seo-linkfarm referrer-spam bulkmail-blaster buyfollowers likes-and-followers
spam-comments article-spinner doorway-pages traffic-exchange-bot
crackedsoftware keygen-download warez-scene serials-and-cracks free-hacks-cheats torrents-cracked
fake-antivirus malware-drop phishing-login account-verify-login
replica-watches replicahandbags fake-rolex designer-replicas cheap-jerseys-outlet
payday-loans-fast instant-payday quickcash-loans forex-profit-robot crypto-doubler get-rich-quick
binary-options-signals bitcoin-giveaway miracle-cures
""".split()
ALLOWED_SITES = """
city-times morning-herald dailytribune worldnews-report radio-north press-agency local-gazette
weather-service trainplanner airport-arrivals ferry-timetable roadworks bus-tracker parceltrack
publiclibrary national-archive cityhall parliament taxoffice courts-service embassy passport-office
university-physics college-of-arts music-school kindergarten mathematics-forum chemistry-notes
astronomy-club botanical-garden history-museum modern-art-gallery theatre-royal film-festival
open-source-tools softwarefoundation python-docs linux-users database-manual free-fonts compilerweekly
developer-handbook cloud-hosting webdesign-studio network-monitor link-checker download-mirror
organic-farm dairyfarmers windfarm-energy farm-machinery seed-company beekeeping-guild orchard-cider
familyrecipes bakery-and-cafe best-bread slowcooking wine-cellar cheese-shop tea-importers restaurant-guide
mountain-hiking cycling-routes runningclub football-league chess-academy swimming-pool trackandtrail
sportscience cricket-scores tennis-coaching ski-resort sailing-school climbing-wall winners-podium
children-hospital dental-practice nursing-journal healthcare-trust vaccination-centre physiotherapy
medical-research diabetes-support pharmacology-department adulteducation adult-literacy eyecare
furniture-outlet garden-shop bookstore cheap-flights discount-tyres shoe-repair toy-shop secondhand-cameras
watchmakers handbag-repairs jewellery-workshop online-grocer hardware-store gift-cards
savings-bank credit-union insurance-broker pension-fund accountants mortgage-advice stock-exchange
photography-blog travel-diary poetry-corner knitting-patterns woodworking parenting-advice book-reviews
birdwatching dog-rescue cat-shelter aquarium-keepers horse-riding model-railway genealogy-records
river-trust ocean-conservation forestry climate-data solar-panels recycling-centre water-company
architects-office construction-supplies plumbing-services electricians locksmith car-rental removals
community-centre volunteer-network church-choir youth-orchestra charity-run women-in-science sussex-walks
essex-county middlesex-archive betterhomes alphabet-learning diabetes-diet addison-engineering
klarvind ostrelle bramwick tolvera quenby-marsh halvorsen morrigan-dale petrescu yamashiro okonkwo
lindqvist delacroix vandermeer kowalczyk fitzwilliam abernathy castellano
""".split()
# Either label has all of these, so that they carry no weight.
PREFIXES = ("", "www.", "blog.", "m.")
ENDINGS = (".example", ".example.com", ".example.org", ".example.net")
PATHS = ("/", "/en/18815.html", "/2024/05/article", "/index.php", "/de/4417/", "/shop/item/66", "/fr/25930")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and path; both empty for null or without ``://``."""
    part = lambda group: F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def gram_cells(part: Column, size: int, mark: str) -> Column:
    """Cells of all n-grams of one length; none if ``part`` is shorter."""
    last = F.length(part) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.pmod(
        F.xxhash64(F.lit(mark), part.substr(i, F.lit(size))), F.lit(CELLS)).cast("int"))).otherwise(
            F.array().cast("array<int>"))


def url_cells(host: Column, path: Column, sizes: tuple[int, ...]) -> Column:
    """Distinct cells of the n-grams of host and path; the ends of the host are marked."""
    ended = F.concat(F.lit("^"), host, F.lit("$"))
    return F.array_distinct(F.concat(*(gram_cells(part, size, mark) for size in sizes
                                       for part, mark in ((ended, "host"), (path, "path")))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, blocked``: the built-in examples, for callers without a labelled table of their own."""
    rows = [f"('https://{PREFIXES[(i + k) % 4]}{site}{ENDINGS[k]}{PATHS[(i + k) % 7]}', {label}D)"
            for label, sites in ((1, BLOCKED_SITES), (0, ALLOWED_SITES))
            for i, site in enumerate(sites) for k in range(4)]
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS labelled(url, blocked)")


def train_urls(labelled: DataFrame, *, sizes: tuple[int, ...] = (3, 4, 5), penalty: float = 0.003) -> Column:
    """Fit on ``url, blocked`` rows; return the block probability as a function of cells.

    The result is an expression over the columns ``_host`` and ``_path``. The labelled table should
    be small: a few thousand URLs of many kinds of sites are enough.
    """
    host, path = host_and_path(F.col("url"))
    cells = labelled.select("blocked", url_cells(host, path, sizes).cast("array<string>").alias("cells"))
    places = CountVectorizerModel.from_vocabulary([str(cell) for cell in range(CELLS)], "cells", "features")
    model = (LogisticRegression(labelCol="blocked", featuresCol="features", regParam=penalty, maxIter=100,
                                standardization=False).fit(places.transform(cells)))
    # One constant array: the optimizer splits the text once.
    weights = F.split(F.lit(",".join(f"{w:.5g}" for w in model.coefficients.toArray())), ",").cast("array<double>")
    score = F.aggregate(url_cells(F.col("_host"), F.col("_path"), sizes), F.lit(float(model.intercept)),
                        lambda total, cell: total + F.get(weights, cell))
    return 1 / (1 + F.exp(-score))


def filter_urls(pages: DataFrame, probability: Column, *, rules: dict[str, str],
                url_column: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, probability, verdict``.

    ``rules`` maps ``host/path-prefix`` to allow or block. A rule covers its host and all
    subdomains; the longest that fits decides, else a probability of 0.5 or more blocks.
    Columns of those names are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.withColumns({"_host": host, "_path": path})
    rule = verdict = None
    for text in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, prefix = text.partition("/")
        fits = (((F.col("_host") == name) | F.col("_host").endswith("." + name))
                & F.col("_path").startswith(slash + prefix))
        rule = (F if rule is None else rule).when(fits, F.lit(text))
        verdict = (F if verdict is None else verdict).when(fits, F.lit(rules[text]))
    learned = F.when(F.col("probability") >= 0.5, BLOCK).otherwise(ALLOW)
    judged = judged.withColumn("probability", probability)
    return judged.withColumns({
        "host": F.col("_host"), "path": F.col("_path"),
        "rule": F.lit(None).cast("string") if rule is None else rule,
        "verdict": learned if verdict is None else F.coalesce(verdict, learned)}).drop("_host", "_path")
