"""Export discovery labels and the features used to predict them."""
