"""Platform-wide pricing constants."""

# Key of the fallback model for products without a dedicated model.
DEFAULT_MODEL_KEY = "0000"

# Global bounds on predicted prices.
MIN_PRICE = 0.0
MAX_PRICE = 1000.0

# Maximum customer rating for products and shops.
MAX_RATING = 5.0

# Maximum products selected per repricing run, and the seller to reprice when none is specified.
SELECTION_LIMIT = 1000
DEFAULT_SELLER = 1

# Examples per training or evaluation batch.
BATCH_SIZE = 128

# Feature vector of the sample product used to spot-check a model.
PROBE_FEATURES = (16.0, 0.156091, 0.477172, 0.628411, 0.595063, 12.8)

# Message the shop front end expects in a price response.
REPLY_MESSAGE = "great!"
