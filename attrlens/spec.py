"""Task specification shared by label encoding, decoding and metrics.

Five face attributes are predicted: three binary tasks (glasses, beard,
mustache) and two multi-class tasks (hair colour, hair length).  Raw
annotations carry integer codes under four source keys; code-map files list,
per class, which codes mean that class.  Everything downstream addresses flags
by name, so the column orders below are only used where a file layout fixes
them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TaskSpec:
    """One predicted attribute.

    ``flags`` pairs each class column of the task's code map with the 0/1
    label flag it sets.  For binary tasks only the positive ('yes') column
    sets a flag; a code in no listed column leaves every flag at 0.
    """

    name: str
    source_key: str
    map_task: str
    kind: str  # "binary" or "multiclass"
    flags: tuple[tuple[str, str], ...]
    classes: tuple[str, ...] = ()


# Source keys of the annotation files that carry the codes.
WANTED_KEYS = ("glasses", "facial_hair", "hair_color", "hair")

# Code-map file stem -> annotation key it is applied to.
MAP_SOURCE_KEYS = {
    "glasses": "glasses",
    "beard": "facial_hair",
    "mustache": "facial_hair",
    "hair_color": "hair_color",
    "hair": "hair",
}

# Class index order used by predictions and task targets.
COLOR_CLASSES = ("blond", "light_brown", "redhead", "dark_brown", "gray_blue")
HAIR_CLASSES = ("bald", "short", "long")

# Display names shown to users, by class index.
COLOR_DISPLAY = ("blond", "châtain", "roux", "brun", "gris-bleu")
HAIR_DISPLAY = ("chauve", "court", "long")

TASKS = (
    TaskSpec("glasses", "glasses", "glasses", "binary", (("yes", "glasses"),)),
    TaskSpec("beard", "facial_hair", "beard", "binary", (("yes", "beard"),)),
    TaskSpec("mustache", "facial_hair", "mustache", "binary", (("yes", "mustache"),)),
    TaskSpec(
        "color",
        "hair_color",
        "hair_color",
        "multiclass",
        tuple((c, c) for c in ("blond", "light_brown", "dark_brown", "redhead", "gray_blue")),
        COLOR_CLASSES,
    ),
    TaskSpec(
        "hair",
        "hair",
        "hair",
        "multiclass",
        tuple((c, c) for c in ("long", "short", "bald")),
        HAIR_CLASSES,
    ),
)

BINARY_TASKS = tuple(t.name for t in TASKS if t.kind == "binary")
MULTICLASS_TASKS = tuple(t.name for t in TASKS if t.kind == "multiclass")

# Flag order of label files and ground-truth sidecars.
LABEL_FLAGS = (
    "glasses", "beard", "mustache",
    "blond", "light_brown", "dark_brown", "redhead", "gray_blue",
    "long", "short", "bald",
)

# Flag order of the prediction file layout.
PREDICTION_FLAGS = (
    "glasses", "beard", "mustache",
    "blond", "light_brown", "redhead", "dark_brown", "gray_blue",
    "bald", "short", "long",
)

# Per-channel statistics (R, G, B) used to standardise tensors.
NORMALIZE_MEAN = (0.485, 0.456, 0.406)
NORMALIZE_STD = (0.229, 0.224, 0.225)

# Foreground: BT.601 grey below this value.
FOREGROUND_THRESHOLD = 250
TARGET_SIZE = 64

# Expected layers of the multi-task CNN: three 3x3 conv blocks
# (3->32->64->128), a dense layer of 256 over the 8192 flattened features,
# and five linear heads.
EXPECTED_LAYERS = (
    ("features.0.weight", (32, 3, 3, 3)),
    ("features.0.bias", (32,)),
    ("features.3.weight", (64, 32, 3, 3)),
    ("features.3.bias", (64,)),
    ("features.6.weight", (128, 64, 3, 3)),
    ("features.6.bias", (128,)),
    ("fc.weight", (256, 8192)),
    ("fc.bias", (256,)),
    ("head_glasses.weight", (1, 256)),
    ("head_glasses.bias", (1,)),
    ("head_beard.weight", (1, 256)),
    ("head_beard.bias", (1,)),
    ("head_mustache.weight", (1, 256)),
    ("head_mustache.bias", (1,)),
    ("head_color.weight", (5, 256)),
    ("head_color.bias", (5,)),
    ("head_hair.weight", (3, 256)),
    ("head_hair.bias", (3,)),
)

# Metrics every cross-validation fold logs per epoch.
ACCURACY_METRICS = ("acc_glasses", "acc_beard", "acc_mustache", "acc_color", "acc_hair")


def task(name: str) -> TaskSpec:
    for t in TASKS:
        if t.name == name:
            return t
    raise KeyError(name)
