"""Fixed values of the connection data model."""

# Feature columns of a connection record, in model input order.
FEATURES = tuple(f"f{i}" for i in range(41))

# Text-typed connection features: protocol, service and connection flag.
TEXT_FEATURES = ("f1", "f2", "f3")

# Attack categories; a class code is the position in this alphabetical list
# (dos 0, normal 1, probe 2, r2l 3, u2r 4).
CATEGORIES = ("dos", "normal", "probe", "r2l", "u2r")

# Class codes trained at each site. Sites overlap: every probe row goes to all
# three sites.
SITE_CLASSES = {0: (0, 1, 2), 1: (1, 2, 3), 2: (2, 3, 4)}

# Layer shapes (outputs, inputs) of the connection classifier network.
NETWORK_SHAPES = ((64, 41), (32, 64), (5, 32))

# Training rows of each class code in the full labelled capture. Losses weighted by
# them can be compared between runs on different data.
CLASS_COUNTS = (67343, 45927, 11656, 995, 52)
