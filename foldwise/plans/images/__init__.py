"""Jobs that classify images from pixels, frozen features or a pretrained network."""
