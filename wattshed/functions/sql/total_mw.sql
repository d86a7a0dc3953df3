capacityge100mw + capacitylt100mw + offshorewindcapacity + onshorewindcapacity + solarpowercapacity
