"""The batch pipeline: from raw orders to the three published revenue marts."""
