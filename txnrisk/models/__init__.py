"""Fitted model components: encoders, classifiers, calibrators and the bundles that package them."""
