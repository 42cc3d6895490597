"""Default category keywords and region mappings, used when the user supplies none."""

from __future__ import annotations

import re

# Giftware keywords, highest-priority category first. "(S)" expands to singular and plural.
_CATEGORY_KEYWORDS = {
    "Christmas & Seasonal": (
        "ADVENT, BAUBLE(S), CHRISTMAS, EASTER, HALLOWEEN, HOLLY, MISTLETOE, NATIVITY, NOEL, "
        "REINDEER, SANTA, SNOWMAN(S), STOCKING, VALENTINE, XMAS, YULE"
    ),
    "Lighting": (
        "CANDLE HOLDER, CHANDELIER, FAIRY LIGHT(S), LAMP(S), LANTERN(S), LED, LIGHT(S), "
        "NIGHTLIGHT, NITELITE, T-LIGHT, T-LIGHT HOLDER, TEALIGHT(S)"
    ),
    "Toys & Games": (
        "BLOCKS, CHILDRENS, COLOURING, DOLL(S), DOLLY, GAME(S), JIGSAW, KIDS, PLAYING CARDS, "
        "PUPPET(S), PUZZLE(S), RACING, RATTLE, ROBOT(S), SKIPPING, SOLDIER(S), SPINNING TOP, "
        "TEDDY(S), TOY(S), TRAIN(S)"
    ),
    "Kitchen & Dining": (
        "APRON(S), BAKING, BOTTLE(S), BOWL(S), CAFETIERE, CAKE(S), CAKESTAND(S), CHOPPING BOARD, "
        "COASTER(S), COLANDER, COOK, CUP(S), CUTLERY, DINNER, EGG CUP, FORK(S), GLASS(S), GRATER, "
        "JUG(S), KNIFE(S), LADLE, LUNCH BAG, LUNCH BOX, MUG(S), NAPKIN(S), PLACEMAT(S), PLATE(S), "
        "SAUCER(S), SCOOP, SPATULA, SPOON(S), TEA SET, TEA TOWEL(S), TEACUP(S), TEAPOT(S), TEASET, "
        "TRAY(S), WHISK, WINE GLASS"
    ),
    "Bags & Accessories": (
        "BACKPACK(S), BAG(S), GLOVES, HANDBAG(S), HAT(S), KEY RING, KEYRING(S), PARASOL(S), "
        "PURSE(S), SCARF(S), SHOPPER(S), TOTE(S), UMBRELLA(S), WALLET(S)"
    ),
    "Stationery": (
        "BOOKMARK(S), DIARY(S), ENVELOPE(S), ERASER, GIFT CARD, GIFT TAG, GIFT WRAP, GIFTWRAP, "
        "GREETING CARD, JOURNAL(S), LETTER(S), NOTE BOOK, NOTE PAD, NOTEBOOK(S), PAPER CHAIN, "
        "PEN(S), PENCIL(S), POSTCARD, RIBBON(S), RUBBER, SHARPENER, STAMP(S), STICKER(S), TAGS, "
        "TISSUE PAPER, WRAPPING"
    ),
    "Home Decor": (
        "ARTWORK, BLACKBOARD, BUNTING, CANDLE(S), CHALKBOARD, CLOCK(S), CURTAIN(S), CUSHION(S), "
        "DECORATION(S), DOOR STOP, DOORMAT, DOORSTOP, FIGURINE, FRAME(S), GARLAND, HANGING, "
        "HEART(S), HOLDER(S), HOOK(S), MEMOBOARD, METAL SIGN, MIRROR(S), ORNAMENT(S), PEG(S), "
        "PICTURE(S), SIGN(S), STATUE, VASE(S), WALL, WICKER, WOODEN SIGN, WREATH(S)"
    ),
    "Storage & Organization": (
        "BASKET(S), BIN(S), BOX(S), CABINET(S), CANISTER(S), CHEST, CONTAINER(S), CRATE(S), "
        "DRAWER(S), HAMPER, JAR(S), POT(S), STORAGE, TIN(S), TRUNK"
    ),
    "Garden": (
        "BIRD FEEDER, BIRDHOUSE, FLOWER POT, FLOWERPOT, GARDEN, GNOME, GREENHOUSE, GROW, GROWING, "
        "HERB(S), PLANT(S), SEED(S), SPADE, TROWEL, WATERING, WIND CHIME, WINDCHIME"
    ),
    "Textile & Fabric": (
        "BLANKET(S), COTTON, FABRIC(S), FELT, KNITTED, LINEN, QUILT(S), RUG(S), THROW(S), "
        "TOWEL(S), WOOL, WOOLLY"
    ),
}

# The sales regions of a wholesaler in the United Kingdom.
_REGIONS = {
    "UK": "United Kingdom",
    "Western Europe": (
        "Austria, Belgium, Channel Islands, France, Germany, Ireland, Italy, Netherlands, "
        "Portugal, Spain, Switzerland"
    ),
    "Scandinavia": "Denmark, Finland, Iceland, Norway, Sweden",
    "Eastern Europe": "Cyprus, Czech Republic, Greece, Lithuania, Malta, Poland",
    "Middle East": "Bahrain, Israel, Lebanon, Saudi Arabia, United Arab Emirates",
    "Asia Pacific": "Australia, Hong Kong, Japan, Korea, Singapore, Thailand",
    "Americas": "Bermuda, Brazil, Canada, United States, West Indies",
    "Africa": "Nigeria, South Africa",
}

# English pluralization rules as (suffix pattern, replacement); the first match applies.
_PLURAL_ENDINGS = (
    ("MAN$", "MEN"),
    ("FE?$", "VES"),
    ("(?<![AEO])Y$", "IES"),
    ("(?<=[SX])$", "ES"),
)


def default_category_rules() -> list[tuple[str, int, list[str]]]:
    """Return the default rows of the `category_rules` table."""
    return [
        (
            category,
            priority,
            [
                form
                for keyword in keywords.split(", ")
                for form in _expand_word_forms(keyword)
            ],
        )
        for priority, (category, keywords) in enumerate(
            _CATEGORY_KEYWORDS.items(), start=1
        )
    ]


def default_country_regions() -> list[tuple[str, str]]:
    """Return the default rows of the `country_regions` table."""
    return [
        (country, region)
        for region, countries in _REGIONS.items()
        for country in countries.split(", ")
    ]


def _expand_word_forms(keyword: str) -> list[str]:
    word = keyword.removesuffix("(S)")
    irregular_plurals = (
        re.sub(pattern, repl, word)
        for pattern, repl in _PLURAL_ENDINGS
        if re.search(pattern, word)
    )
    return [word] if word == keyword else [word, next(irregular_plurals, f"{word}S")]
