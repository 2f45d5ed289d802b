"""Models trained on the catalog as alternatives to the hand-tuned matching rules."""
