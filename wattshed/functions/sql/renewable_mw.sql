offshorewindcapacity + onshorewindcapacity + solarpowercapacity
