capacityge100mw + capacitylt100mw
