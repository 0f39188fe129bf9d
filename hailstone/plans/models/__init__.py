"""Models of fares, durations, tips and demand. Each is trained on earlier trips and evaluated on later ones."""
